import re

import pytest
from pyspark.sql import functions as F

from opsight.llm.personal_data import KINDS, TERM, document_personal_data, identifiers, personal_spans, revealing_terms, sanitised

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def direct(text):
    out = []
    for i, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            if {"email": True, "ip": all(int(p or 0) < 256 for p in m.group().split(".")) if kind == "ip" else False,
                "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((i, m.start(), m.end(), m.group()))
    return out


@pytest.fixture(scope="module")
def rows(spark, odd):
    given = [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").collect()]
    # Made-up identifiers, valid and not, side by side, overlapping and in very long runs.
    made = [None, "", "a@b.c", "a@b.c%x@y.z", "a@b.c_d@e.f@g.h", "é\U0001f600 jo.e+x@mail.example.org, 1.2.3.4.5.6.7.8", "999.1.2.3.4 001.002.003.004 256.1.1.1",
            "4111 1111 1111 1111", "4111-1111-1111-1111 4111111111111112", "+4111 1111 1111 1111", "+1 (555) 010-9999. +1 2", "++1 555 010 9999 ) x",
            "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8 9 0 1 2 3", "0" * 13, "0 " * 19, "x" * 2000, "1" * 2000, "1." * 900, "a.b@" * 900,
            "m@n.org " * 3000, "+1 555 010 9999, " * 700, "a@b a@b. @b.c a@-.-"]
    return given + made


def test_identifiers_match_direct_search(spark, rows):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string").repartition(8)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in docs.select("doc_id", identifiers(F.col("text")).alias("spans")).collect()}
    assert got == {i: direct(t) for i, t in enumerate(rows)}
    assert len([k for k, *_ in KINDS]) == len({s[0] for spans in got.values() for s in spans})


def test_long_runs_are_read_once(spark):
    runs = ["x" * 10 ** 6, "1" * 10 ** 6, "1.2.3." * 10 ** 5 + "x", "1 " * 10 ** 5, "+1" + "(" * 10 ** 6]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(runs)], "doc_id long, text string")
    assert [r[0] for r in docs.select(F.size(identifiers(F.col("text")))).collect()] == [0, 0, 75000, 0, 0]


def test_words_that_reveal_an_address_are_found(spark):
    # Invented people and addresses.
    filler = "the quick report was sent on time and nobody asked about it again".split()
    text = lambda i, who, mail: f"{filler[i % 13]} {filler[(i * 5) % 13]} note {i} from {who} via {mail} {filler[(i * 7) % 13]}"
    rows = [(i, text(i, "Zorvald Quib", "zq@mail.example")) for i in range(8)]
    rows += [(100 + i, text(i, "Miller", "m1@mail.example" if i < 6 else f"x{i}@mail.example")) for i in range(10)]
    rows += [(200 + i, "the report of Copycat cc@mail.example was sent") for i in range(50)]
    rows += [(300, "Zorvald, alone and the rest"), (301, "Zorvalds report"), (302, None), (303, ""), (304, "Miller wrote")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, spans int, term string")
    terms = {r.term: r for r in revealing_terms(docs).collect()}
    assert {"Zorvald", "Quib", "Miller"} <= set(terms) and not {"the", "report", "Copycat", "from", "via"} & set(terms)
    assert terms["Quib"].doubt == 0 and abs(terms["Quib"].pmi - terms["Quib"].information) < 1e-9
    assert abs(terms["Miller"].information - terms["Miller"].pmi - terms["Miller"].doubt) < 1e-9 and 0.5 < terms["Miller"].doubt < 1
    found = personal_spans(docs, out="found")
    got = {r.doc_id: r for r in found.select("doc_id", "found", sanitised(F.col("text"), F.col("found")).alias("clean")).collect()}
    assert [tuple(s)[:3] for s in got[300].found] == [(TERM, 0, 7)] and got[301].found == [] and got[302].clean is None
    assert got[304].clean == "[word] wrote" and got[300].clean == "[word], alone and the rest"
    assert got[0].clean == "the the note 0 from [word]  via [email] the" and got[200].clean == "the report of Copycat [email] was sent"


def test_sanitised_texts_keep_all_else(spark):
    many = " ".join(f"w{i} a{i}@b.example," for i in range(700))
    rows = [(1, many), (2, "+4111 1111 1111 1111 end"), (3, "none"), (4, None), (5, "a@b.c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("s", identifiers(F.col("text")))
    got = {r[0]: r[1] for r in docs.select("doc_id", sanitised(F.col("text"), F.col("s"))).collect()}
    assert got == {1: " ".join(f"w{i} [email]," for i in range(700)), 2: "+[card] end", 3: "none", 4: None, 5: "[email]"}
    assert personal_spans(docs.limit(0).drop("s")).count() == 0


def test_documents_without_personal_data_stay_clean(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for r in document_personal_data(spark, sf001).collect():
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s[0] == i for s in direct(texts[r.doc_id])) for i in range(4))
        assert r.spans == "" or sum((r.n_email, r.n_ip, r.n_card, r.n_phone)) > 0
