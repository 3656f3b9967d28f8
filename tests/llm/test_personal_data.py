"""Personal data against plain regular expressions; all names, numbers and addresses are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from roadcast.llm.personal_data import find_personal_data, passes_luhn, passes_mod97
from roadcast.llm.queries import personal_data_spans


def _luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


BASE = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([ -]?[0-9])+", lambda m: 14 <= len(re.sub(r"\D", "", m)) <= 19 and _luhn(re.sub(r"\D", "", m))),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15),
)


def _expected(text):
    spans = [(m.start(), k, m.end(), kind) for k, (kind, pattern, valid) in enumerate(BASE)
             for m in re.finditer(pattern, text or "") if valid(m[0])]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def _found(df):
    return [(r.doc_id, [(s.kind, s.start, s.end) for s in r.personal_data]) for r in df.collect()]


def test_matches_plain_expressions(spark):
    rng = random.Random(5)
    pieces = ["1", "12", "255", "4539 1488 0343 6467", "4539148803436467", "0", ".", ".", "-", " ", " ", "+", "+1 (", ") ",
              "@", "a", "b_c", "é", "😀", "\n", "a@b.co", "%", "1.2.3.4", "+33 1 23 45 67 89", "x.y", "_", "(", "  "]
    rows = [(i, "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 60)))) for i in range(3000)]
    rows += [(-1, None), (-2, ""), (-3, "a@b.c_d@e.f 1.2.3.4.5.6.7.8 256.1.1.1")]
    want = {i: _expected(t) for i, t in rows}
    assert sum(map(len, want.values())) > 500
    got = _found(find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: [s for s in spans if s[0] in {"email", "ip", "card", "phone"}] for i, spans in got} == want


def test_long_texts(spark):
    rows = [(1, "a@b.co é " * 40_000), (2, "7" * 300_000), (3, "x" * 300_000), (4, "1.2.3." * 50_000), (5, "+1 (" * 50_000),
            (6, "a@b" + ".c" * 100_000), (7, "1 " * 150_000)]
    got = dict(_found(find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))))
    assert got[1] == [("email", 9 * k, 9 * k + 6) for k in range(40_000)]
    assert got[6] == [("email", 0, 200_003)]
    assert len(got[4]) == 37_500 and got[4][-1] == ("ip", 299_992, 299_999)
    assert not got[2] and not got[3] and not got[5] and not got[7]


def test_checks_and_context(spark):
    texts = ["IBAN GB82 WEST 1234 5698 7654 32.", "IBAN GB82 WEST 1234 5698 7654 33.", "call (020) 555-0101 now",
             "(020) 555-0101", "her SSN: 123-45-6789", "part 123-45-6789", "4539148803436467 4539148803436467"]
    got = _found(find_personal_data(spark.createDataFrame(enumerate(texts), "doc_id long, text string")))
    assert [[s[0] for s in spans] for _, spans in got] == [
        ["iban"], [], ["local_phone"], [], ["social_security"], [], ["card_in_list", "card_in_list"]]
    row = spark.range(1).select(passes_luhn(F.lit("79927398713")), passes_luhn(F.lit("79927398710")),
                                passes_mod97(F.lit("DE89370400440532013000")), passes_mod97(F.lit("DE88370400440532013000")))
    assert tuple(row.first()) == (True, False, True, False)


def test_columns_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "a@b.co", 3), (1, "a@b.co", 3), (None, None, None)],
                               "doc_id long, text string, found_email int").withColumn("Personal_Data", F.lit("x"))
    got = find_personal_data(df)
    assert got.columns == ["doc_id", "text", "found_email", "personal_data"]
    assert sorted(len(r.personal_data) for r in got.collect()) == [0, 1, 1]
    assert [r.found_email for r in got.orderBy("doc_id").collect()] == [None, 3, 3]
    assert find_personal_data(df.limit(0)).count() == 0


def test_corpus_digests(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    want = {r.doc_id: _expected(r.text) for r in docs.select("doc_id", "text").collect()}
    rows = personal_data_spans(spark, data_dir).collect()
    assert len(rows) == len(want) and any(want.values())
    for row in rows:
        base = want[row.doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in base).encode()).hexdigest()
        assert {f"{k}:{a}:{b}" for k, a, b in base} <= set(row.spans.split(","))
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            sum(k == kind for k, _, _ in base) for kind in ("email", "ip", "card", "phone")]
