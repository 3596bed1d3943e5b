"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each statement runs over the landed tables registered as views under their
own names and is used by the tests as an independent statement of a job's
result. The statements are written plainly, row by row, with window
functions where the jobs use bucketed numbering.
"""

from __future__ import annotations

# A plain decimal number, optionally signed, with an optional exponent,
# surrounded by optional white space.
DECIMAL_RE = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"
# Clock reading H:M:S.F with one- or two-digit fields and a 1-6 digit fraction.
CLOCK_RE = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,6})$"


def _decimal(col: str) -> str:
    v = f"try_cast(regexp_extract({col}, '{DECIMAL_RE}', 1) as double)"
    return f"(case when regexp_matches({col}, '{DECIMAL_RE}') and isfinite({v}) then {v} end)"


def _clock_us(col: str) -> str:
    def part(i: int) -> str:
        return f"cast(regexp_extract({col}, '{CLOCK_RE}', {i}) as bigint)"

    valid = f"regexp_matches({col}, '{CLOCK_RE}') and {part(1)} <= 23 and {part(2)} <= 59 and {part(3)} <= 59"
    frac = f"cast(rpad(regexp_extract({col}, '{CLOCK_RE}', 4), 6, '0') as bigint)"
    return f"(case when {valid} then (({part(1)} * 60 + {part(2)}) * 60 + {part(3)}) * 1000000 + {frac} end)"


def _hhmm(col: str) -> str:
    return (
        f"(case when {_clock_us(col)} is not null then "
        f"lpad(cast(cast(regexp_extract({col}, '{CLOCK_RE}', 1) as int) as varchar), 2, '0') || ':' || "
        f"lpad(cast(cast(regexp_extract({col}, '{CLOCK_RE}', 2) as int) as varchar), 2, '0') end)"
    )


def _round2(x: str) -> str:
    return f"cast(printf('%.2f', {x}) as double)"


def _period(col: str) -> str:
    whens = "\n".join(
        f"    when {col} between '{h:02d}:00' and '{h + 1:02d}:59' then '{h:02d}:00 - {h + 1:02d}:59'"
        for h in range(0, 24, 2)
    )
    return f"(case\n{whens}\n    else 'Unknown' end)"


def _time_part(col: str) -> str:
    return f"(case when strpos({col}, 'T') > 0 then substr(split_part({col}, 'T', 2), 1, 5) end)"


def _diff(wrap: bool = False) -> str:
    d = f"({_clock_us('on_scene_time_gmt')} - {_clock_us('incident_creation_time_gmt')})"
    if wrap:
        d = f"(case when {d} < 0 then {d} + 86400000000 else {d} end)"
    return f"({d} / 60000000.0)"


NYC_CANDIDATE = "incident_classification_group = 'Structural Fires' and valid_incident_rspns_time_indc = 'Y'"

NYC_REASON = f"""(case
    when first_activation_datetime is null then 'missing_datetime'
    when strpos(first_activation_datetime, 'T') = 0 then 'bad_datetime'
    when incident_response_seconds_qy is null then 'missing_seconds'
    when {_decimal('incident_response_seconds_qy')} is null then 'bad_seconds'
  end)"""

LA_REASON = f"""(case
    when incident_creation_time_gmt is null then 'missing_creation'
    when on_scene_time_gmt is null then 'missing_on_scene'
    when {_clock_us('incident_creation_time_gmt')} is null then 'bad_creation'
    when {_clock_us('on_scene_time_gmt')} is null then 'bad_on_scene'
  end)"""

NYC_FACTS = f"""nyc_facts as (
  select seq, page_no, incident_borough, zipcode, starfire_incident_id,
         split_part(first_activation_datetime, 'T', 1) as date,
         {_time_part('first_activation_datetime')} as time,
         {_round2(_decimal('incident_response_seconds_qy') + ' / 60')} as response_time
  from nyc_incidents
  where {NYC_CANDIDATE} and {NYC_REASON} is null
), nyc_numbered as (
  select *, row_number() over (order by seq) as fire_id from nyc_facts
)"""

NYC_DIM = f"""nyc_dim as (
  select row_number() over (order by first_seq) as neighborhood_id, neighborhood
  from (select incident_borough as neighborhood, min(seq) as first_seq
        from nyc_incidents where {NYC_CANDIDATE} and incident_borough is not null group by 1)
)"""

LA_FACTS = f"""la_facts as (
  select seq, incident_number, dispatch_sequence,
         {_hhmm('incident_creation_time_gmt')} as time,
         {_round2(_diff())} as response_time,
         {_round2(_diff(True))} as wrapped_response_time
  from la_incidents
  where {LA_REASON} is null
), la_numbered as (
  select *, row_number() over (order by seq) as fire_id from la_facts
)"""

BRIDGE_POSITIONAL = """bridge_pos as (
  select s.fire_id, d.neighborhood_id
  from (select seq, valid_incident_rspns_time_indc as flag, incident_borough,
               row_number() over (order by seq) as fire_id
        from nyc_incidents
        where incident_classification_group = 'Structural Fires'
          and not (coalesce(valid_incident_rspns_time_indc = 'Y', false) and incident_borough is null)) s
  join nyc_dim d on d.neighborhood = s.incident_borough
  where s.flag = 'Y'
)"""

NYC_PERIOD_MEANS = f"""with {NYC_FACTS}
select {_period('time')} as period, avg(response_time) as avg_response_time from nyc_facts group by 1"""

LA_PERIOD_MEANS = f"""with {LA_FACTS}
select {_period('time')} as period, avg(response_time) as avg_response_time from la_facts group by 1"""

LA_PERIOD_MEANS_WRAPPED = f"""with {LA_FACTS}
select {_period('time')} as period, avg(wrapped_response_time) as avg_response_time from la_facts group by 1"""

NYC_FIRES = f"""with {NYC_FACTS}
select fire_id, date, time, response_time from nyc_numbered"""

LA_FIRES = f"""with {LA_FACTS}
select fire_id, time, response_time from la_numbered"""

SURROGATE_FIRE_ID = f"""with {NYC_FACTS}
select seq, fire_id from nyc_numbered"""

FIRST_N_ACCEPTED = f"""with {NYC_FACTS}
select seq, fire_id from nyc_numbered where fire_id <= 100"""

FIRST_N_SCANNED = f"""with head as (select * from la_incidents order by seq limit 100)
select seq, row_number() over (order by seq) as fire_id from head where {LA_REASON} is null"""

PERIOD_BUCKET = f"""select seq, {_period(_time_part('first_activation_datetime'))} as period from nyc_incidents"""

ISO_DATE_PART = "select seq, split_part(first_activation_datetime, 'T', 1) as date_part from nyc_incidents"

ISO_TIME_PART = f"select seq, {_time_part('first_activation_datetime')} as time_part from nyc_incidents"

SECONDS_TO_MINUTES = f"select seq, {_decimal('incident_response_seconds_qy')} / 60 as minutes from nyc_incidents"

PARSE_CLOCK = f"select seq, {_clock_us('incident_creation_time_gmt')} as creation_us from la_incidents"

FORMAT_CLOCK = f"select seq, {_hhmm('incident_creation_time_gmt')} as hhmm from la_incidents"

CLOCK_DIFF_MINUTES = f"select seq, {_diff()} as diff_minutes from la_incidents"

ROUND_MINUTES = f"select seq, {_round2(_diff())} as rounded from la_incidents where {_diff()} is not null"

FILTER_VALID_FLAG = "select seq from nyc_incidents where valid_incident_rspns_time_indc = 'Y'"

FILTER_REQUIRED_FIELDS = f"""
select 'nyc' as city, seq from nyc_incidents
where {NYC_CANDIDATE} and first_activation_datetime is not null and incident_response_seconds_qy is not null
union all
select 'la' as city, seq from la_incidents
where incident_creation_time_gmt is not null and on_scene_time_gmt is not null"""

REJECTS = f"""
select 'nyc' as city, seq, {NYC_REASON} as reason from nyc_incidents where {NYC_CANDIDATE} and {NYC_REASON} is not null
union all
select 'la' as city, seq, {LA_REASON} as reason from la_incidents where {LA_REASON} is not null"""

REJECTS_BY_REASON = f"select city, reason, count(*) as rows from ({REJECTS}) group by 1, 2"

DIMENSION_FIRST_SEEN = f"with {NYC_DIM} select neighborhood_id, neighborhood from nyc_dim"

BRIDGE_LOOKUP = f"""with {NYC_FACTS}, {NYC_DIM}
select f.fire_id, d.neighborhood_id from nyc_numbered f join nyc_dim d on d.neighborhood = f.incident_borough"""

BRIDGE_POSITIONAL_SQL = f"with {NYC_DIM}, {BRIDGE_POSITIONAL} select fire_id, neighborhood_id from bridge_pos"

LEFT_JOIN_CHAIN = f"""with {NYC_FACTS}, {NYC_DIM}, bridge as (
  select f.fire_id, d.neighborhood_id from nyc_numbered f join nyc_dim d on d.neighborhood = f.incident_borough
)
select d.neighborhood_id, d.neighborhood, b.fire_id, f.fire_id as fact_fire_id
from nyc_dim d left join bridge b on d.neighborhood_id = b.neighborhood_id
left join nyc_numbered f on b.fire_id = f.fire_id"""

FIRES_PER_NEIGHBORHOOD = f"""with {NYC_FACTS}, {NYC_DIM}
select d.neighborhood, count(f.fire_id) as num_fires
from nyc_dim d left join nyc_numbered f on f.incident_borough = d.neighborhood group by 1"""

FIRES_PER_NEIGHBORHOOD_POSITIONAL = f"""with {NYC_FACTS}, {NYC_DIM}, {BRIDGE_POSITIONAL}
select d.neighborhood, count(f.fire_id) as num_fires
from nyc_dim d left join bridge_pos b on b.neighborhood_id = d.neighborhood_id
left join nyc_numbered f on f.fire_id = b.fire_id group by 1"""

BRIDGE_ORPHANS = f"""with {NYC_FACTS}, {NYC_DIM}, {BRIDGE_POSITIONAL}
select distinct 'bridge_without_fact' as kind, fire_id from bridge_pos where fire_id not in (select fire_id from nyc_numbered)
union all
select 'fact_without_bridge' as kind, fire_id from nyc_numbered where fire_id not in (select fire_id from bridge_pos)"""

RESPONSE_BY_BOROUGH_AND_PERIOD = f"""with {NYC_FACTS}
select incident_borough as neighborhood, {_period('time')} as period, count(*) as fires, avg(response_time) as avg_response_time
from nyc_facts where incident_borough is not null group by 1, 2"""

FIRES_PER_DAY_BY_BOROUGH = f"""with {NYC_FACTS}
select date, incident_borough as neighborhood, count(*) as fires from nyc_facts group by 1, 2"""

FIRES_PER_PERIOD = f"""with {NYC_FACTS}, {LA_FACTS}
select 'nyc' as city, {_period('time')} as period, count(*) as fires from nyc_facts group by 1, 2
union all
select 'la' as city, {_period('time')} as period, count(*) as fires from la_facts group by 1, 2"""

MONTHLY_PERIOD_MEANS = f"""with {NYC_FACTS}
select substr(date, 1, 7) as month, {_period('time')} as period, count(*) as fires, avg(response_time) as avg_response_time
from nyc_facts group by 1, 2"""

FIRES_PER_ZIPCODE = f"""with {NYC_FACTS}
select zipcode, count(*) as fires, avg(response_time) as avg_response_time from nyc_facts group by 1"""

MIDNIGHT_CROSSINGS_LA = f"""with {LA_FACTS}
select {_period('time')} as period, count(*) as rows, count(*) filter (where response_time < 0) as negative,
       min(response_time) as min_response_time
from la_facts group by 1"""

REPEATED_INCIDENT_AUDIT = """
select starfire_incident_id, count(*) as versions, min(seq) as first_seq, max(seq) as last_seq,
       count(distinct incident_response_seconds_qy) + max(case when incident_response_seconds_qy is null then 1 else 0 end) as seconds_values,
       count(distinct valid_incident_rspns_time_indc) + max(case when valid_incident_rspns_time_indc is null then 1 else 0 end) > 1 as flag_changed
from nyc_incidents group by 1 having count(*) >= 2"""

RESPONSE_QUANTILES_EXACT = f"""with {NYC_FACTS}, ranked as (
  select {_period('time')} as period, response_time,
         row_number() over (partition by {_period('time')} order by response_time) as k,
         count(*) over (partition by {_period('time')}) as n
  from nyc_facts
)
select period, max(n) as fires,
       min(response_time) filter (where k >= ceil(n * 0.5)) as p50,
       min(response_time) filter (where k * 10 >= n * 9) as p90
from ranked group by 1"""

CITY_PERIOD_COMPARISON = f"""with {NYC_FACTS}, {LA_FACTS},
n as (select {_period('time')} as period, avg(response_time) as nyc_avg from nyc_facts group by 1),
l as (select {_period('time')} as period, avg(wrapped_response_time) as la_avg from la_facts group by 1)
select coalesce(n.period, l.period) as period, nyc_avg, la_avg, nyc_avg - la_avg as diff
from n full outer join l on n.period = l.period"""

NYC_FIRES_UPSERT = f"""with {NYC_FACTS}
select starfire_incident_id, seq as last_seq, date, time, response_time, incident_borough
from nyc_facts qualify row_number() over (partition by starfire_incident_id order by seq desc) = 1"""

LA_FIRES_MERGE = f"""with {LA_FACTS}
select incident_number, dispatch_sequence, seq as first_seq, time, response_time
from la_facts qualify row_number() over (partition by incident_number, dispatch_sequence order by seq) = 1"""

DIMENSION_NEW_MEMBERS = f"""with firsts as (
  select incident_borough as neighborhood, min(seq) as first_seq
  from nyc_incidents where {NYC_CANDIDATE} and incident_borough is not null group by 1
), new as (
  select f.neighborhood, f.first_seq from firsts f
  where f.neighborhood not in (select neighborhood from borough_dim)
)
select neighborhood_id, neighborhood, false as is_new from borough_dim
union all
select (select max(neighborhood_id) from borough_dim) + row_number() over (order by first_seq), neighborhood, true
from new"""

DIMENSION_GROWTH_BY_BATCH = f"""with firsts as (
  select incident_borough as neighborhood, min(seq) as first_seq, arg_min(page_no, seq) as first_page
  from nyc_incidents where {NYC_CANDIDATE} and incident_borough is not null group by 1
), new as (
  select * from firsts where neighborhood not in (select neighborhood from borough_dim)
)
select neighborhood_id, neighborhood, cast(null as bigint) as added_page from borough_dim
union all
select (select max(neighborhood_id) from borough_dim) + row_number() over (order by first_seq), neighborhood, first_page
from new"""

TABLE_APPEND = f"""with {LA_FACTS}, n as (select count(*) as c from la_facts)
select fire_id, time, response_time from la_numbered
union all
select fire_id + (select c from n), time, response_time from la_numbered"""

LA_REPEATED_RUNS = f"""with head as (select * from la_incidents order by seq limit 100),
run as (select row_number() over (order by seq) as k,
               {_hhmm('incident_creation_time_gmt')} as time, {_round2(_diff())} as response_time
        from head where {LA_REASON} is null),
m as (select count(*) as c from run)
select (r.i - 1) * (select c from m) + k as fire_id, time, response_time
from run, (select unnest(range(1, 4)) as i) r"""

TABLE_OVERWRITE = f"""with {NYC_FACTS}, {NYC_DIM}
select 'nyc_fires' as table_name, (select count(*) from nyc_facts) as row_count
union all select 'neighborhoods', (select count(*) from nyc_dim)
union all select 'fire_neighborhood', (select count(*) from nyc_facts f join nyc_dim d on d.neighborhood = f.incident_borough)"""

PERIOD_SERIES = f"""select cast(row_number() over (order by period) as integer) as position, period, avg_response_time
from ({NYC_PERIOD_MEANS})"""

NEIGHBORHOOD_SERIES = f"""select cast(row_number() over (order by neighborhood) as integer) as position, neighborhood, num_fires
from ({FIRES_PER_NEIGHBORHOOD})"""

FORMAT_REPORT_LINE = f"""
select 'count' as kind, neighborhood as label, neighborhood || ': ' || num_fires as line from ({FIRES_PER_NEIGHBORHOOD})
union all
select 'period', period, period || ': ' || printf('%.2f', avg_response_time) || ' minutes' from ({NYC_PERIOD_MEANS})"""

APPROX_DISTINCT_INCIDENTS = f"""with {NYC_FACTS}
select incident_borough as neighborhood, count(*) as fires, count(distinct starfire_incident_id) as incidents
from nyc_facts where incident_borough is not null group by 1"""

RESPONSE_BY_STATION_LA = f"""with parsed as (
  select station, {_clock_us('incident_creation_time_gmt')} as s, {_clock_us('on_scene_time_gmt')} as e from la_incidents
)
select station, count(*) as units,
       avg({_round2("(case when e < s then e - s + 86400000000 else e - s end) / 60000000.0")}) as avg_response_time,
       count(*) filter (where e < s) as midnight_crossings
from parsed where s is not null and e is not null group by 1"""

LANDING_DELAY_NYC = """with r as (
  select try_strptime(incident_datetime, '%Y-%m-%dT%H:%M:%S.%g') as called, incident_datetime, fetched_at from nyc_incidents
)
select case when called is not null then substr(incident_datetime, 1, 7) end as month, count(*) as records,
       count(*) filter (where date_diff('day', cast(called as date), cast(fetched_at as date)) > 30) as late_records,
       max(date_diff('day', cast(called as date), cast(fetched_at as date))) as max_delay_days
from r group by 1"""

REPORT_LINES = """report_lines as (
  select report_id, unnest(range(1, len(parts) + 1)) as line_no, regexp_replace(unnest(parts), '\r$', '') as line
  from (select report_id, string_split(body, chr(10)) as parts from saved_reports)
)"""

COUNT_ROWS = f"""{REPORT_LINES}, count_marked as (
  select *, min(case when contains(line, 'Average number of fires per neighborhood') then line_no end)
              over (partition by report_id) as s
  from report_lines
), count_bounded as (
  select *, min(case when contains(line, 'Average response time per 2-hour period') and line_no > s then line_no end)
              over (partition by report_id) as e
  from count_marked
), count_lines as (
  select report_id, line_no, regexp_replace(line, '^\\s+|\\s+$', '', 'g') as t
  from count_bounded where line_no > s and (e is null or line_no < e)
), count_rows as (
  select report_id, cast(line_no as integer) as line_no, split_part(t, ': ', 1) as neighborhood,
         case when regexp_matches(substr(t, strpos(t, ': ') + 2), '^[+-]?[0-9]+$')
              then try_cast(substr(t, strpos(t, ': ') + 2) as bigint) end as num_fires
  from count_lines where strpos(t, ': ') > 0
)"""

PERIOD_ROWS = f"""period_headed as (
  select *, last_value(case when contains(line, 'Average ') then line end ignore nulls)
              over (partition by report_id order by line_no rows between unbounded preceding and 1 preceding) as heading
  from report_lines
), period_lines as (
  select report_id, line_no, line,
         case when contains(heading, 'Average response time per 2-hour period in NYC') then 'NYC'
              when contains(heading, 'Average response time per 2-hour period in LA') then 'LA' end as city,
         regexp_replace(line, '^\\s+|\\s+$', '', 'g') as t
  from period_headed
), period_split as (
  select *, length(t) - strpos(reverse(t), ' :') as cut from period_lines
  where city is not null and not contains(line, 'Average ') and strpos(t, ': ') > 0
), period_rows as (
  select report_id, cast(line_no as integer) as line_no, city, substr(t, 1, cut - 1) as period,
         {_decimal("regexp_replace(substr(t, cut + 2), ' minutes$', '')")} as avg_minutes
  from period_split
)"""

REPORT_SECTION_SCAN = f"with {COUNT_ROWS} select * from count_rows"

REPORT_PERIOD_SCAN = f"with {REPORT_LINES}, {PERIOD_ROWS} select * from period_rows"

REPORT_VALIDATION = f"""with {COUNT_ROWS}, {PERIOD_ROWS},
c as (select report_id, count(*) as n, count(*) filter (where num_fires is null) as bad from count_rows group by 1),
p as (select report_id, count(*) as n from period_rows group by 1)
select r.report_id,
       contains(body, 'Average number of fires per neighborhood') as has_counts,
       contains(body, 'Average response time per 2-hour period in NYC') as has_nyc,
       contains(body, 'Average response time per 2-hour period in LA') as has_la,
       coalesce(c.n, 0) as count_lines, coalesce(c.bad, 0) as bad_count_lines, coalesce(p.n, 0) as period_lines,
       ends_with(body, chr(10)) as ends_with_newline
from saved_reports r left join c on c.report_id = r.report_id left join p on p.report_id = r.report_id"""


def _report(sections: str, start: str = "1") -> str:
    return f"""with {NYC_FACTS}, {NYC_DIM}, {LA_FACTS},
counts as (select d.neighborhood, count(f.fire_id) as num_fires
           from nyc_dim d left join nyc_numbered f on f.incident_borough = d.neighborhood group by 1),
nyc_means as (select {_period('time')} as period, avg(response_time) as m from nyc_facts group by 1),
la_means as (select {_period('time')} as period, avg(response_time) as m from la_facts group by 1),
all_lines as (
  select 1 as section_no, 1 as k, '' as label, 'Average number of fires per neighborhood:' as line
  union all select 1, 2, neighborhood, neighborhood || ': ' || num_fires from counts
  union all select 2, 0, '', ''
  union all select 2, 1, '', 'Average response time per 2-hour period in NYC:'
  union all select 2, 2, period, period || ': ' || printf('%.2f', m) || ' minutes' from nyc_means
  union all select 3, 0, '', ''
  union all select 3, 1, '', 'Average response time per 2-hour period in LA:'
  union all select 3, 2, period, period || ': ' || printf('%.2f', m) || ' minutes' from la_means
), numbered as (
  select cast(row_number() over (order by section_no, k, label) as integer) as line_no, cast(section_no as integer) as section_no, line
  from all_lines where section_no in ({sections})
)"""


FIRE_REPORT_BUILD = _report("1, 2, 3") + "\nselect line_no, section_no, line from numbered"

REPORT_OVERWRITE = _report("1") + "\nselect line_no, line from numbered"

REPORT_APPEND = _report("1, 2, 3") + "\nselect line_no, line from numbered where section_no > 1"

LANDED_FILES = """landed_files as (
  select *,
    case when http_status <> 200 then 'http_error'
         when body is null or regexp_matches(body, '^\\s*$') then 'empty'
         when not coalesce(json_valid(body), false) then 'corrupt'
         when json_type(body) <> 'ARRAY' then 'corrupt'
         when city = 'nyc' and not coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda x: json_type(x) = 'ARRAY')), true) then 'corrupt'
         when city = 'nyc' and not coalesce(list_bool_and(list_transform(json_extract(body, '$[*][*]'), lambda x: json_type(x) = 'OBJECT')), true) then 'corrupt'
         when city = 'la' and not coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true) then 'corrupt'
         else 'ok' end as outcome
  from (select distinct on (file_id) * from feed_pages order by file_id)
), nyc_pages as (
  select file_id, fetch_no, unnest(json_extract(body, '$[*]')) as pg,
         cast(unnest(range(cast(json_array_length(body) as bigint))) as integer) as page
  from landed_files where outcome = 'ok' and city = 'nyc'
), nyc_landed as (
  select file_id, fetch_no, page, unnest(json_extract(pg, '$[*]')) as rec,
         cast(unnest(range(cast(json_array_length(pg) as bigint))) as integer) as pos
  from nyc_pages
), la_landed as (
  select file_id, fetch_no, unnest(json_extract(body, '$[*]')) as rec,
         cast(unnest(range(cast(json_array_length(body) as bigint))) as integer) as pos
  from landed_files where outcome = 'ok' and city = 'la'
)"""


def _fields(names: list[str]) -> str:
    return ", ".join(f"json_extract_string(rec, '$.{n}') as {n}" for n in names)


NYC_LANDED_FIELDS = [
    "starfire_incident_id",
    "incident_classification_group",
    "valid_incident_rspns_time_indc",
    "first_activation_datetime",
    "incident_response_seconds_qy",
    "incident_borough",
    "zipcode",
]
LA_LANDED_FIELDS = ["incident_creation_time_gmt", "on_scene_time_gmt", "unit_type"]

LANDING_FILE_AUDIT = f"""with {LANDED_FILES}
select file_id, city, http_status, outcome,
       cast(case when outcome <> 'ok' then 0 when city = 'nyc' then json_array_length(body) else 1 end as integer) as pages,
       case when outcome <> 'ok' then 0 when city = 'nyc' then coalesce(len(json_extract(body, '$[*][*]')), 0)
            else json_array_length(body) end as records
from landed_files"""

SCAN_OR_EMPTY = f"select file_id, records from ({LANDING_FILE_AUDIT})"

NYC_LANDING_INGEST = f"""with {LANDED_FILES}
select file_id, page, pos, {_fields(NYC_LANDED_FIELDS)} from nyc_landed"""

LA_LANDING_INGEST = f"""with {LANDED_FILES}
select file_id, pos, {_fields(LA_LANDED_FIELDS)} from la_landed"""

FLAT_PAGES = f"""{LANDED_FILES}, nyc_files as (
  select file_id, fetch_no,
         coalesce(sum(json_array_length(body)) over (order by fetch_no, file_id rows between unbounded preceding and 1 preceding), 0) as first_page
  from landed_files where outcome = 'ok' and city = 'nyc'
), flat as (
  select l.*, cast(f.first_page + l.page as bigint) as page_no,
         row_number() over (order by f.first_page + l.page, l.pos) - 1 as seq
  from nyc_landed l join nyc_files f using (file_id)
)"""

FLATTEN_PAGES = f"""with {FLAT_PAGES}
select page_no, pos, seq, json_extract_string(rec, '$.starfire_incident_id') as starfire_incident_id from flat"""

LANDING_APPEND_PAGE = f"""with {FLAT_PAGES}
select page_no, pos, json_extract_string(rec, '$.starfire_incident_id') as starfire_incident_id from flat"""

LANDING_APPEND_RECORDS = f"""with {LANDED_FILES}
select row_number() over (order by fetch_no, pos) - 1 as seq,
       json_extract_string(rec, '$.incident_creation_time_gmt') as incident_creation_time_gmt,
       json_extract_string(rec, '$.on_scene_time_gmt') as on_scene_time_gmt
from la_landed"""

FEED_SCAN_EQUALITY = f"""with {LANDED_FILES}
select fetch_no, page, pos, {_fields(NYC_LANDED_FIELDS)} from nyc_landed
where json_extract_string(rec, '$.incident_classification_group') = 'Structural Fires'"""

FEED_SCAN_NOT_NULL = f"""with {LANDED_FILES}
select fetch_no, pos, {_fields(LA_LANDED_FIELDS)} from la_landed
where json_extract_string(rec, '$.on_scene_time_gmt') is not null"""

STREAMING_LANDING_FILES = f"""with {LANDED_FILES}, recs as (
  select {_fields(NYC_LANDED_FIELDS)} from nyc_landed
), facts as (
  select {_time_part('first_activation_datetime')} as time,
         {_round2(_decimal('incident_response_seconds_qy') + ' / 60')} as response_time
  from recs where {NYC_CANDIDATE} and {NYC_REASON} is null
)
select {_period('time')} as period, count(*) as fires, avg(response_time) as avg_response_time from facts group by 1"""

TRAVEL_SHARE_NYC = f"""with c as (
  select incident_borough as neighborhood, {_period(_time_part('first_activation_datetime'))} as period,
         {_decimal('incident_travel_tm_seconds_qy')} as travel, {_decimal('incident_response_seconds_qy')} as response
  from nyc_incidents
  where {NYC_CANDIDATE} and {NYC_REASON} is null and incident_borough is not null
)
select neighborhood, period, count(*) as fires, count(travel) as with_travel,
       avg({_round2('travel / 60')}) as avg_travel_minutes,
       sum(travel) / sum(case when travel is not null then response end) as travel_share
from c group by 1, 2"""

UNIT_TYPE_MEANS_LA = f"""with {LA_FACTS}, u as (
  select f.*, i.unit_type, {_clock_us('i.on_scene_time_gmt')} < {_clock_us('i.incident_creation_time_gmt')} as crossed
  from la_facts f join la_incidents i using (seq)
)
select unit_type, {_period('time')} as period, count(*) as units, avg(wrapped_response_time) as avg_response_time,
       count(*) filter (where crossed) as midnight_crossings
from u group by 1, 2"""

ENGINES_VS_RESPONSE_NYC = f"""with e as (
  select regexp_replace(engines_assigned_quantity, '^\\s+|\\s+$', '', 'g') as t,
         {_round2(_decimal('incident_response_seconds_qy') + ' / 60')} as response_time
  from nyc_incidents where {NYC_CANDIDATE} and {NYC_REASON} is null
)
select case when regexp_matches(t, '^[0-9]+$') then try_cast(t as bigint) end as engines,
       count(*) as fires, avg(response_time) as avg_response_time
from e group by 1"""

FIRES_BY_CLASSIFICATION_NYC = f"""with c as (
  select incident_classification, {_round2(_decimal('incident_response_seconds_qy') + ' / 60')} as response_time
  from nyc_incidents where {NYC_CANDIDATE} and {NYC_REASON} is null
)
select incident_classification, count(*) as fires, avg(response_time) as avg_response_time from c group by 1"""

BY_QUERY: dict[str, str] = {
    "avg_response_by_period_nyc": NYC_PERIOD_MEANS,
    "avg_response_by_period_la": LA_PERIOD_MEANS,
    "avg_response_by_period_la_wrapped": LA_PERIOD_MEANS_WRAPPED,
    "incremental_ingest": NYC_PERIOD_MEANS,
    "incremental_ingest_la": LA_PERIOD_MEANS,
    "nyc_fires": NYC_FIRES,
    "nyc_incident_load": NYC_FIRES,
    "la_fires": LA_FIRES,
    "la_incident_load": LA_FIRES,
    "surrogate_fire_id": SURROGATE_FIRE_ID,
    "first_n_accepted": FIRST_N_ACCEPTED,
    "first_n_scanned": FIRST_N_SCANNED,
    "period_bucket": PERIOD_BUCKET,
    "iso_date_part": ISO_DATE_PART,
    "iso_time_part": ISO_TIME_PART,
    "seconds_to_minutes": SECONDS_TO_MINUTES,
    "parse_clock": PARSE_CLOCK,
    "format_clock": FORMAT_CLOCK,
    "clock_diff_minutes": CLOCK_DIFF_MINUTES,
    "round_minutes": ROUND_MINUTES,
    "filter_valid_flag": FILTER_VALID_FLAG,
    "filter_required_fields": FILTER_REQUIRED_FIELDS,
    "reject_malformed": REJECTS,
    "streaming_quarantine": REJECTS,
    "rejects_by_reason": REJECTS_BY_REASON,
    "dimension_first_seen": DIMENSION_FIRST_SEEN,
    "bridge_lookup": BRIDGE_LOOKUP,
    "bridge_positional": BRIDGE_POSITIONAL_SQL,
    "left_join_chain": LEFT_JOIN_CHAIN,
    "fires_per_neighborhood": FIRES_PER_NEIGHBORHOOD,
    "streaming_borough_counts": FIRES_PER_NEIGHBORHOOD,
    "fires_per_neighborhood_reference": FIRES_PER_NEIGHBORHOOD_POSITIONAL,
    "bridge_orphans": BRIDGE_ORPHANS,
    "response_by_borough_and_period": RESPONSE_BY_BOROUGH_AND_PERIOD,
    "fires_per_day_by_borough": FIRES_PER_DAY_BY_BOROUGH,
    "fires_per_period": FIRES_PER_PERIOD,
    "monthly_period_means": MONTHLY_PERIOD_MEANS,
    "fires_per_zipcode": FIRES_PER_ZIPCODE,
    "midnight_crossings_la": MIDNIGHT_CROSSINGS_LA,
    "repeated_incident_audit": REPEATED_INCIDENT_AUDIT,
    "response_quantiles_exact": RESPONSE_QUANTILES_EXACT,
    "city_period_comparison": CITY_PERIOD_COMPARISON,
    "nyc_fires_upsert": NYC_FIRES_UPSERT,
    "la_fires_merge": LA_FIRES_MERGE,
    "dimension_new_members": DIMENSION_NEW_MEMBERS,
    "dimension_growth_by_batch": DIMENSION_GROWTH_BY_BATCH,
    "table_append": TABLE_APPEND,
    "la_repeated_runs": LA_REPEATED_RUNS,
    "table_overwrite": TABLE_OVERWRITE,
    "period_series": PERIOD_SERIES,
    "neighborhood_series": NEIGHBORHOOD_SERIES,
    "format_report_line": FORMAT_REPORT_LINE,
    "response_by_station_la": RESPONSE_BY_STATION_LA,
    "landing_delay_nyc": LANDING_DELAY_NYC,
    "report_section_scan": REPORT_SECTION_SCAN,
    "report_period_scan": REPORT_PERIOD_SCAN,
    "report_validation": REPORT_VALIDATION,
    "fire_report_build": FIRE_REPORT_BUILD,
    "report_overwrite": REPORT_OVERWRITE,
    "report_append": REPORT_APPEND,
    "landing_file_audit": LANDING_FILE_AUDIT,
    "scan_or_empty": SCAN_OR_EMPTY,
    "nyc_landing_ingest": NYC_LANDING_INGEST,
    "la_landing_ingest": LA_LANDING_INGEST,
    "flatten_pages": FLATTEN_PAGES,
    "landing_append_page": LANDING_APPEND_PAGE,
    "landing_append_records": LANDING_APPEND_RECORDS,
    "feed_scan_equality": FEED_SCAN_EQUALITY,
    "feed_scan_not_null": FEED_SCAN_NOT_NULL,
    "streaming_landing_files": STREAMING_LANDING_FILES,
    "travel_share_nyc": TRAVEL_SHARE_NYC,
    "unit_type_means_la": UNIT_TYPE_MEANS_LA,
    "engines_vs_response_nyc": ENGINES_VS_RESPONSE_NYC,
    "fires_by_classification_nyc": FIRES_BY_CLASSIFICATION_NYC,
}

# Exact counts stated for a job whose distinct counts are approximate.
APPROXIMATE = {"approx_distinct_incidents": APPROX_DISTINCT_INCIDENTS}
