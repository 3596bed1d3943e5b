"""The text report: titled sections of 'label: value' lines, and reading it back.

A report has up to three sections: borough counts, NYC period means and LA
period means. Every section after the first starts with one empty line.
Lines within a section follow their label in ascending binary order. Minutes
are printed with exactly two decimals, rounded on the exact binary value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.numbers import decimal_value, minutes_text

COUNTS_TITLE = "Average number of fires per neighborhood:"
NYC_TITLE = "Average response time per 2-hour period in NYC:"
LA_TITLE = "Average response time per 2-hour period in LA:"

COUNTS_MARK = "Average number of fires per neighborhood"
PERIOD_MARK = "Average response time per 2-hour period"
NYC_MARK = "Average response time per 2-hour period in NYC"
LA_MARK = "Average response time per 2-hour period in LA"


def count_line(name: Column, count: Column) -> Column:
    """'NAME: COUNT'."""
    return F.concat(F.coalesce(name, F.lit("None")), F.lit(": "), count.cast("string"))


def period_line(period: Column, minutes: Column) -> Column:
    """'PERIOD: M.MM minutes'."""
    return F.concat(period, F.lit(": "), minutes_text(minutes), F.lit(" minutes"))


def count_section_rows(counts: DataFrame) -> DataFrame:
    """(label, line) of a borough count result (neighborhood, num_fires)."""
    return counts.select(
        F.col("neighborhood").alias("label"), count_line(F.col("neighborhood"), F.col("num_fires")).alias("line")
    )


def period_section_rows(means: DataFrame) -> DataFrame:
    """(label, line) of a period means result (period, avg_response_time)."""
    return means.select(
        F.col("period").alias("label"), period_line(F.col("period"), F.col("avg_response_time")).alias("line")
    )


def section(rows: DataFrame, title: str, section_no: int, leading_blank: bool) -> DataFrame:
    """(section_no, k, label, line): optional blank, title, then sorted rows."""
    spark = rows.sparkSession
    head = [(0, "", "")] if leading_blank else []
    head.append((1, "", title))
    top = spark.createDataFrame(head, "k int, label string, line string")
    body = rows.select(F.lit(2).alias("k"), "label", "line")
    return top.unionByName(body).withColumn("section_no", F.lit(section_no))


def number_lines(sections: DataFrame, start: int = 1) -> DataFrame:
    """(line_no, section_no, line) in report order.

    A report holds a handful of lines per member and period, so numbering
    them with one ordered window is cheap.
    """
    w = Window.orderBy("section_no", "k", "label")
    return sections.select(
        (F.row_number().over(w) + (start - 1)).cast("int").alias("line_no"),
        F.col("section_no").cast("int").alias("section_no"),
        "line",
    )


def with_section_numbers(lines: DataFrame) -> DataFrame:
    """(line_no, section_no, line) of a rendered report read back.

    Every section after the first starts with its one empty line and no
    value line is empty, so a line's section is one more than the empty
    lines up to it.
    """
    upto = Window.orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    blank = F.when(F.col("line") == "", 1).otherwise(0)
    return lines.select("line_no", (F.sum(blank).over(upto) + 1).cast("int").alias("section_no"), "line")


# ---- reading saved report bodies ---------------------------------------------

def report_lines(reports: DataFrame, body: str = "body") -> DataFrame:
    """`reports` with `lines` for the body: split at '\\n', a trailing '\\r' dropped.

    A report stays one row until its sections are found, so that reading
    reports needs no shuffle.
    """
    lines = F.transform(F.split(F.col(body), "\n", -1), lambda x: F.regexp_replace(x, "\r$", ""))
    return reports.withColumn("lines", lines)


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _after_first(s: Column, sep: str) -> Column:
    return F.substring(s, F.instr(s, sep) + len(sep), F.length(s))


def _split_last(s: Column, sep: str) -> tuple[Column, Column]:
    """(before, after) the last occurrence of `sep` in `s`."""
    pos = F.length(s) - F.locate(sep[::-1], F.reverse(s)) - len(sep) + 2
    return F.substring(s, F.lit(1), pos - 1), F.substring(s, pos + len(sep), F.length(s))


def _entries(own: Column, start: Column) -> Column:
    """Array of (line_no, text) for stripped lines that hold ': '; `own` are the lines after line `start`."""
    numbered = F.transform(own, lambda x, i: F.struct((start + i + 1).alias("line_no"), _strip(x).alias("text")))
    return F.filter(numbered, lambda e: F.instr(e["text"], ": ") > 0)


def count_entries(lines: DataFrame) -> DataFrame:
    """`lines` with `entries`: (line_no, neighborhood, num_fires) of each report's borough count section.

    The section starts after the first line containing the counts title and
    ends before the next line containing the period title, or at the end.
    Lines without ': ' after stripping are skipped; the rest split at the
    first ': ' into name and value, the value a whole number or null ('12.0'
    gives null). `entries` is null for a report without the section.
    """
    start = F.array_position(F.transform("lines", lambda x: x.contains(COUNTS_MARK)), True).cast("int")
    after = lines.withColumn("_start", start).withColumn(
        "_own", F.when(F.col("_start") > 0, F.slice("lines", F.col("_start") + 1, F.size("lines")))
    )
    # Relative to the start; 0 where no period section follows.
    end = F.array_position(F.transform("_own", lambda x: x.contains(PERIOD_MARK)), True).cast("int")
    own = F.when(end > 0, F.slice("_own", F.lit(1), F.greatest(end - 1, F.lit(0)))).otherwise(F.col("_own"))

    def entry(e: Column) -> Column:
        value = _after_first(e["text"], ": ")
        return F.struct(
            e["line_no"].alias("line_no"),
            F.substring_index(e["text"], ": ", 1).alias("neighborhood"),
            F.when(value.rlike(r"^[+-]?[0-9]+$"), value.try_cast("long")).alias("num_fires"),
        )

    return after.withColumn("entries", F.transform(_entries(own, F.col("_start")), entry)).drop("_start", "_own")


def section_count_rows(lines: DataFrame) -> DataFrame:
    """One row per entry of the borough count section of each report."""
    return count_entries(lines).select("report_id", F.inline("entries"))


def period_entries(lines: DataFrame) -> DataFrame:
    """`lines` with `entries`: (line_no, city, period, avg_minutes) of each report's NYC and LA period sections.

    A section begins after a line containing the NYC or LA period title and
    ends before the next line containing 'Average '. Stripped lines split at
    the last ': ' into period and 'VALUE minutes'; the mean is null when
    VALUE is not a decimal number.
    """
    numbered = F.transform("lines", lambda x, i: F.struct((i + 1).alias("no"), x.alias("line")))
    headings = lines.withColumn("_heads", F.filter(numbered, lambda x: x["line"].contains("Average ")))

    def of_section(head: Column, k: Column) -> Column:
        # A section's lines are those between its heading and the next one.
        stop = F.coalesce(F.get("_heads", k + 1)["no"], F.size("lines") + 1)
        city = F.when(head["line"].contains(NYC_MARK), "NYC").when(head["line"].contains(LA_MARK), "LA")
        own = F.slice("lines", head["no"] + 1, stop - head["no"] - 1)
        return F.transform(_entries(own, head["no"]), lambda e: entry(e, city))

    def entry(e: Column, city: Column) -> Column:
        period, rest = _split_last(e["text"], ": ")
        minutes = decimal_value(F.regexp_replace(rest, " minutes$", ""))
        return F.struct(e["line_no"].alias("line_no"), city.alias("city"), period.alias("period"), minutes.alias("avg_minutes"))

    every = F.flatten(F.transform("_heads", of_section))
    return headings.withColumn("entries", F.filter(every, lambda e: e["city"].isNotNull())).drop("_heads")


def section_period_rows(lines: DataFrame) -> DataFrame:
    """One row per entry of the NYC and LA period sections of each report."""
    return period_entries(lines).select("report_id", F.inline("entries"))
