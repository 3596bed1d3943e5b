"""The secret scan's counts and places against plain Python, over whole documents."""

import hashlib
import os
import re
import time
from itertools import pairwise

import pytest

from emberline.llm import secret_scan

DATA = os.environ["TEST_DATA_DIR"]
NAMED = re.compile(r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def plain(text):
    found = [[(m.start(), "assign", m.end()) for m in NAMED.finditer(text) if len(m[2]) >= 6]]
    found += [[(m.start(), kind, m.end()) for m in re.finditer(p, text) if len(m[0]) >= n] for kind, p, n in (("access", "AKIA[A-Z0-9]+", 20), ("hex", "[0-9a-f]+", 24))]
    order = {"assign": 0, "access": 1, "hex": 2}
    spans = ",".join(f"{k}:{s}:{e}" for s, k, e in sorted(sum(found, []), key=lambda f: (f[0], order[f[1]])))
    return *map(len, found), hashlib.sha256(spans.encode()).hexdigest(), spans


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_document(spark, folder):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{DATA}/{folder}/documents.parquet").collect()}
    got = secret_scan.secret_scan(spark, f"{DATA}/{folder}").collect()
    assert len(got) == len(texts)
    for r in got:
        *want, spans = plain(texts[r.doc_id])
        assert [r.n_assign, r.n_access, r.n_hex, r.base_sha256] == want, r.doc_id
        assert [s for s in r.spans.split(",") if s and not s.startswith("owned")] == [s for s in spans.split(",") if s]
    assert sum(r.n_assign + r.n_access + r.n_hex for r in got) > 5


def test_a_long_list_of_checksums_takes_time_in_proportion():
    # Made-up file names and checksums.
    line = lambda i: f"{hashlib.md5(str(i).encode()).hexdigest()}  part-Xy{i:06d}-Zw9Kq27LmN4\n"
    spent = []
    for n in (5_000, 20_000):
        text = "".join(map(line, range(n)))
        start = time.process_time()
        found = secret_scan.candidates(text)
        spent.append(time.process_time() - start)
        assert len(found) == 2 * n and all(a[2] <= b[0] for a, b in pairwise(found))
    assert spent[1] < 10 * spent[0]
