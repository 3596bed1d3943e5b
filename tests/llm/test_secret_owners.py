"""Keys of no known form that more than one owner holds."""

from emberline.llm.secret_scan import find_secrets


def test_copies_of_a_leak_do_not_hide_its_key(spark):
    # Keys made up for the test.
    two, copied, mixed, published = "zq81Kd0vPw_27mXt4LhR9b", "Hy63nBv0sQe_81kUw5TzA2c", "Lp40Fj7rXo_95gMd3YiN6k", "Wc27Es9uGa_14bVq8KoZ5h"
    rows = [(f"use {two} now", "a"), (f"try {two} here", "b")]
    rows += [(f"use {copied} now", o) for o in "abcd"]
    rows += [(f"use {mixed} now", o) for o in "abcd"] + [(f"{mixed} again", "a"), (f"{mixed} once more", "a")]
    rows += [(f"use {published} as {o} does", o) for o in "abc"]
    table = spark.createDataFrame([(i, t, o, "r") for i, (t, o) in enumerate(rows)], "doc_id long, text string, owner string, repo string")
    got = {r.doc_id: len(r.spans) for r in find_secrets(table).collect()}
    assert got == {i: int(published not in t) for i, (t, _) in enumerate(rows)}
