"""Sites under public suffixes of several labels."""

from emberline.llm.url_reputation import host_reputation


def test_sites_under_a_shared_suffix_are_judged_apart(spark):
    rows = [(f"{k}.{site}.co.uk", 40, good) for k in "abc" for site, good in (("fine", 40), ("poor", 0))]
    rows += [("new.fine.co.uk", 0, 0), ("new.poor.co.uk", 0, 0), ("co.uk", 0, 0), ("x.org", 4, 2), ("", 0, 0)]
    got = {r.host: r.mean for r in host_reputation(spark.createDataFrame(rows, "host string, n long, good long")).collect()}
    assert len(got) == len(rows) and got["new.fine.co.uk"] > 0.8 and got["new.poor.co.uk"] < 0.2
