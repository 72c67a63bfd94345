import math
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from costlens.llm.disclosure import disclosing_terms, sanitise
from costlens.llm.personal_spans import personal_spans, redact, span_list
from tests.llm.rows import documents, odd_documents, prose

# Addresses and numbers below are made up for the tests.
TEXTS = [
    "a.b+c@x-y.example.com, b@c@d.example x@nodot me@a.b_you@c.d.", "é\U0001f600 ip 10.0.0.255 256.1.1.1 1.2.3.4.5.6.7.8 0001.2.3.4 .1.2.3",
    "4111 1111 1111 1111 4111-1111-1111-1112 41111111111111111111 4111  1111", "+1 (555) 555-0100 +123 +1234567890123456 + 1 +1.2.3.4.5.6.7.8",
    "9" * 60_000, "a" * 60_000 + "@", "1 " * 5_000, "a@b" * 20_000, "+1" + "(" * 5_000, "x@y.z " * 3_000, "1.1.1.1 " * 300,
]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in kinds.items() for m in re.finditer(p, text) if ok(m[0]))


def test_spans_match_a_plain_search(spark):
    rows = odd_documents() + [(100 + i, t, "en", "a", 0) for i, t in enumerate(TEXTS)]
    got = sanitise(documents(spark, rows)).select("doc.text", span_list(F.col("base")).alias("base"), span_list(F.col("spans")).alias("spans")).collect()
    assert len(got) == len(rows)
    quick = lambda t: len(set(t)) > 2 or len(t) < 50_000  # the plain search is quadratic in long runs, which hold nothing
    for r in got:
        assert r.base == (plain_spans(r.text or "") if quick(r.text or "") else ""), (r.text or "")[:60]
        assert r.spans.startswith(r.base)


def plain_disclosing(texts):
    """Removed and generalised terms of each text, by counting every pair."""
    of_term, of_name = defaultdict(set), defaultdict(set)
    for text in set(texts):
        names = re.findall(r"\S+@\S+", text)
        for term in set(re.findall(r"\w+", text.lower())):
            of_term[term].add(text)
        for name in names:
            of_name[name].add(text)
    holding = set().union(*of_name.values())
    n, n_terms = len(texts), sum(bool(t & holding) for t in of_term.values())
    share = defaultdict(float)
    for held in of_name.values():
        worth = -math.log(min(len(held) / n, 0.5))
        for term, used in of_term.items():
            both = len(held & used)
            if both >= 3 and n_terms * math.exp(-both * worth) <= 0.01:
                share[term] = max(share[term], 1 + math.log(both / len(used)) / worth)
    out = {t: (sorted(k for k in share if t in of_term[k] and share[k] >= 0.98),
               sorted(k for k in share if t in of_term[k] and 0.93 <= share[k] < 0.98)) for t in set(texts)}
    return {t: found for t, found in out.items() if any(found)}


def test_disclosing_terms_match_counting_every_pair(spark):
    # Made-up people, each with an address; some texts are directories of many of them.
    rng, texts = random.Random(4), []
    for i in range(400):
        people = rng.sample(range(60), rng.choice([0, 0, 1, 1, 2, 25]))
        said = [f"name{p} p{p}@corp.example" if rng.random() < 0.9 else f"p{p}@corp.example" for p in people]
        alone = [f"name{rng.randrange(60)}"] if rng.random() < 0.1 else []
        texts.append(" ".join([prose(i, 20, 900), *said, *alone]))
    texts += texts[:30]
    df = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    keys = {tuple(r.key): r.text for r in df.filter("text is not null").select(
        "text", F.struct(F.xxhash64("text"), F.length("text")).alias("key")).collect()}
    got = {keys[tuple(r.text_key)]: (sorted(r.removed), sorted(r.generalised)) for r in disclosing_terms(df).collect()}
    expected = plain_disclosing(texts)
    assert got == expected and any(r for r, _ in expected.values()) and any(g for _, g in expected.values())


def test_rare_words_beside_an_address_found_everywhere_stay(spark):
    # A made-up address in the footer of half of all texts.
    rows = [(i, f"{prose(i, 30, 3000)}{' write to info@corp.example' * (i % 2)}", "en", "a", 0) for i in range(400)]
    found = sanitise(documents(spark, rows)).select(F.explode("spans.value").alias("value")).distinct().collect()
    assert {r.value for r in found} <= {"info@corp.example", "write", "to"}


def test_terms_that_give_an_entity_away_are_found_everywhere(spark):
    rows = [(i, f"{prose(i, 30)} zanzibarian office mail jo@corp.example or call w{i} w{i + 1}", "en", "a", 0) for i in range(6)]
    rows += [(50, "The Zanzibarian was here, no address given", "en", "a", 0)]
    rows += [(100 + i, prose(i, 40) + " office mail or call", "en", "a", 0) for i in range(200)]
    out = {r.doc_id: r for r in sanitise(documents(spark, rows)).select("doc.doc_id", "doc.text", "spans", redact(F.col("doc.text"), F.col("spans")).alias("clean")).collect()}
    assert [s.value for s in out[50].spans] == ["Zanzibarian"]
    assert all({"jo@corp.example", "zanzibarian"} == {s.value for s in out[i].spans} for i in range(6))
    assert all(not out[100 + i].spans and out[100 + i].clean == out[100 + i].text for i in range(200))
    assert "[EMAIL]" in out[0].clean and "jo@" not in out[0].clean and "zanzibarian" not in out[0].clean


def test_terms_far_from_the_entity_count_over_whole_texts(spark):
    # The names are made up; each stands in a heading or a signature, out of sight of the address.
    rows = [(i, f"Quillfeather\n{prose(i, 60)} jo@corp.example {prose(i + 50, 60)}\nOndrassik", "en", "a", 0) for i in range(5)]
    rows += [(5 + i, f"{prose(i, 60)} Marblethorpe {'x ' * 50 * (i > 2)} al@corp.example", "en", "a", 0) for i in range(5)]
    rows += [(100 + i, prose(i, 60), "en", "a", 0) for i in range(200)]
    out = {r.doc_id: {s.value for s in r.spans} for r in sanitise(documents(spark, rows)).select("doc.doc_id", "spans").collect()}
    assert all(out[i] == {"jo@corp.example", "Quillfeather", "Ondrassik"} for i in range(5))
    assert all({"al@corp.example", "Marblethorpe"} <= out[5 + i] for i in range(5))
    assert not any(out[100 + i] for i in range(200))


def test_short_terms_are_judged_by_what_they_tell(spark):
    # Made-up names and a made-up staff code.
    rows = [(i, f"Kim, 李娜 (q7) to be asked: jo@corp.example {prose(i, 40)}", "en", "a", 0) for i in range(5)]
    rows += [(100 + i, f"{prose(i, 40)} to be asked", "en", "a", 0) for i in range(200)]
    out = {r.doc_id: {s.value for s in r.spans} for r in sanitise(documents(spark, rows)).select("doc.doc_id", "spans").collect()}
    assert all(out[i] == {"jo@corp.example", "Kim", "李娜", "q7"} for i in range(5))
    assert not any(out[100 + i] for i in range(200))


def test_terms_are_judged_from_three_texts_on(spark):
    # Made-up names, one beside an address in two texts and one in three.
    rows = [(i, f"{prose(i, 40)} Quillfeather jo@corp.example", "en", "a", 0) for i in range(2)]
    rows += [(10 + i, f"{prose(i + 10, 40)} Ondrassik al@corp.example", "en", "a", 0) for i in range(3)]
    rows += [(100 + i, prose(i, 40), "en", "a", 0) for i in range(200)]
    out = {r.doc_id: {s.value for s in r.spans} for r in sanitise(documents(spark, rows)).select("doc.doc_id", "spans").collect()}
    assert all(out[i] == {"jo@corp.example"} for i in range(2)) and all(out[10 + i] == {"al@corp.example", "Ondrassik"} for i in range(3))


def test_redaction_joins_overlapping_spans(spark):
    df = spark.createDataFrame([("call +1 10.0.0.1 22 now",), ("nothing",), (None,)], "text string")
    spans = personal_spans(F.coalesce("text", F.lit("")))
    assert [r[0] for r in df.select(redact(F.col("text"), spans)).collect()] == ["call [PHONE] now", "nothing", None]


def test_no_documents(spark):
    assert sanitise(documents(spark, [])).count() == 0
