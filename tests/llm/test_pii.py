"""Base patterns against Python's regular expressions; disclosing terms and replacement on small rows."""

import random
import re

from pyspark.sql import functions as F

from spark_dwh.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def brute(text):
    found = []
    for k, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "ip" and any(int(p) > 255 for p in m[0].split(".")) or kind == "phone" and not 10 <= len(digits) <= 15
                    or kind == "card" and not (14 <= len(digits) <= 19 and luhn(digits))):
                continue
            found.append((m.start(), m.end(), k))
    return sorted(found)


def test_spans_equal_plain_patterns(spark):
    # Contacts and card numbers are made up for the test.
    texts = [None, "", "no data", "a@b.com", "é x.y@mail.example.org_z@q.de, 1.2.3.4.5.6.7.8 and 1.2.3.400 001.02.3.0255",
             "@a.b a@b a@@b.c a@b..c x@y.z@w.v", "+1 (499) 555-6503, +44 20 7946 0958 ext +12 +1-2-3-4-5-6-7-8-9-0-1-2-3-4-5-6",
             "4111 1111 1111 1111 4111-1111-1111-1112 4111111111111111 1234 5", "日本+79991234567..", "a." * 3000 + "@b.c" + ".d" * 3000]
    got = pii.with_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans] for r in got} == {i: brute(t or "") for i, t in enumerate(texts)}


def test_disclosing_terms_are_marked_everywhere_but_copies_do_not_count(spark):
    # Made-up texts: one person is named next to a phone number in unrelated texts.
    rnd = random.Random(4)
    filler = ["".join(rnd.choices("abcdefghij", k=10)) for _ in range(400)]
    rows = [" ".join([*filler[20 * i:20 * i + 10], "ask Zimmerle under +1 499 555 6503 today", *filler[20 * i + 10:20 * i + 20]])
            for i in range(8)]
    rows += ["visit Uniquetown or write to one@example.org soon, says the copied text"] * 9
    rows += [f"today you ask for nothing under the sun {w}" for w in filler[300:400]] + ["ZIMMERLE was here", None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, spans string")
    terms = {s.value for r in pii.with_spans(docs, bits=3.0).collect() for s in r.spans if s.kind == pii.KINDS.index("term")}
    assert terms == {"Zimmerle", "ZIMMERLE"}
    clean = {r.doc_id: r.text for r in pii.sanitise(docs.drop("spans"), bits=3.0).collect()}
    assert "ask [term] under [phone] today" in clean[0] and clean[10].startswith("visit Uniquetown or write to [email] soon")
    assert clean[117] == "[term] was here" and clean[118] is None and clean[119] == ""
    assert pii.with_spans(docs.limit(0)).select(F.size("spans")).count() == 0


def test_fixed_signature_and_distant_names_disclose_but_near_copies_do_not(spark):
    # Made-up letters, names and numbers.
    rnd = random.Random(5)

    def words(n):
        return " ".join("".join(rnd.choices("abcdefghij", k=7)) for _ in range(n))
    line = "with kind regards from your advisor Quendolin in the northern branch office, call +1 499 555 6503"
    rows = [f"{words(40)} {line}" for _ in range(12)]
    rows += [f"Dear Wolperting, {words(40)} +1 499 555 7704" for _ in range(12)]
    copied = words(150).split()
    for i in range(12):
        copied[10 * i] = words(1)
        rows.append(" ".join([*copied, "Copytown", "one@example.org"]))
    rows += [words(20) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    terms = {s.value for r in pii.with_spans(docs, bits=3.0).collect() for s in r.spans if s.kind == pii.KINDS.index("term")}
    assert {"Quendolin", "Wolperting"} <= terms and "Copytown" not in terms
