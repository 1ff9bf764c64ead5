"""Rules, secrets, duplicates and scores of documents, against brute force.

All texts, labels and credentials here are made up for the test.
"""

import base64
import bz2
import gzip
import hashlib
import lzma
import random
import re
import time
import zlib
from collections import Counter
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from strata.llm.line_rules import apply_line_rules
from strata.llm.mixture import copies_drawn, rake, sample_mixture, shares_reached, with_sampling_rates, with_topics
from strata.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from strata.llm.quality_ranking import fit_quality, text_features
from strata.llm.secrets import PIECE_BYTES, find_secrets, redact, redact_secrets, secret_report
from strata.llm.toxicity import drop_toxic, fit_toxicity, term_slots, with_toxicity

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " \n\t ", "one", "one two three four", "one two three four", "x " * 30_000, "\x0b\x1c odd blank"]


def documents(spark, texts, **columns):
    rows = [(i, t, "en", f"s{i % 2}" if i % 5 else None, len(t) if t else None) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, DOCUMENTS)
    return frame.withColumns({name: F.lit(value) for name, value in columns.items()})


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def test_line_rules_match_brute_force(spark):
    rng = random.Random(1)
    texts = ODD_TEXTS + ["\n".join(" ".join(words(rng, rng.randint(0, 8), 3)) for _ in range(rng.randint(1, 12))) for _ in range(60)]
    got = {r.doc_id: r for r in apply_line_rules(documents(spark, texts, kept="clash", lines=1)).collect()}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(found[k : k + 5]) for k in range(len(found) - 4)]
        seen, repeated = Counter(windows), set()
        for k, window in enumerate(windows):
            if seen[window] > 1:
                repeated.update(range(k, k + 5))
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = got[i]
        assert (row.n_words, row.word_chars) == (len(found), sum(map(len, found)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(found) < 10 or 100 * len(repeated) > 20 * len(found))


def test_lines_of_many_documents_are_removed(spark):
    rng = random.Random(2)
    texts = [" ".join(words(rng, 20)) + "\nSubscribe  to our newsletter" for _ in range(60)]
    texts += ["subscribe to our newsletter\n" * 3 + "and some more words are here now"] * 1
    rows = apply_line_rules(documents(spark, texts).withColumn("source", F.lit("host")), least_left=0.5).orderBy("doc_id").collect()
    assert all(r.clean_text == t.split("\n")[0] and r.kept for r, t in zip(rows[:60], texts))
    assert rows[60].n_removed_words == 12 and not rows[60].kept


SECRET = "password=hunter2xyz99"
WRAPPED = [
    SECRET,
    quote(SECRET, safe=""),
    quote(quote(SECRET, safe=""), safe=""),
    base64.b64encode(SECRET.encode()).decode(),
    base64.b64encode(base64.b64encode(SECRET.encode())).decode(),
    base64.b64encode(gzip.compress(quote(SECRET, safe="").encode())).decode(),
    "".join(f"\\u{ord(c):04x}" for c in SECRET),
]


@pytest.mark.parametrize("wrapped", WRAPPED)
def test_secrets_are_found_below_layers(wrapped):
    plain, every = find_secrets(f"é see {wrapped} there")
    assert any((s.start, s.end) == (6, 6 + len(wrapped)) for s in every)
    assert bool(plain) == (wrapped == SECRET)


@pytest.mark.parametrize(
    "secret",
    [
        r'"\u0070assword": "hunter22abc',
        "password: %68unter22abc",
        "%70assword : hunter22abc",
        "password %3A hunter22abc",
        r"\u0070assword = %68unter22abc",
    ],
)
def test_secrets_are_found_when_only_a_part_is_encoded(secret):
    text = f"some words {{{secret}}} and more words %41 at the end"
    encoded = base64.b64encode(text.encode()).decode()
    start = text.index(secret.lstrip('"'))
    assert [(s.start, s.end) for s in find_secrets(text)[1]] == [(start, text.index("}"))]
    assert [(s.start, s.end) for s in find_secrets(f"see {encoded} there")[1]] == [(4, 4 + len(encoded))]


@pytest.mark.parametrize("width", [64, 76])
@pytest.mark.parametrize("line_end", ["\n", "\r\n  "])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_secrets_are_found_across_lines_of_base64(width, line_end, pack):
    rng = random.Random(8)
    for before in range(36, 60, 3):
        inner = "é" * (before // 2) + f" {SECRET} " + " ".join(words(rng, 60, 10_000))
        encoded = base64.b64encode(pack(inner.encode())).decode().rstrip("=")
        wrapped = line_end.join(encoded[i : i + width] for i in range(0, len(encoded), width))
        for head, tail in (("", ""), ("see: ", " there"), ("-----BEGIN CERTIFICATE-----\n", "\n-----END CERTIFICATE-----")):
            masked = redact(head + wrapped + tail)
            assert "[secret]" in masked and wrapped[:width] not in masked


@pytest.mark.parametrize("character", ["\u00a0", "\u00ad", "\u200d", "\f", "\x1b[31m", "\0"])
def test_secrets_are_found_beside_any_character(character):
    encoded = base64.b64encode(f"some{character}text {SECRET}".encode()).decode()
    assert redact(f"see {encoded} there") == "see [secret] there"


@pytest.mark.parametrize("pack", [gzip.compress, zlib.compress, bz2.compress, lzma.compress])
def test_joined_compressed_files_are_scanned_to_their_end(pack):
    packed = pack(b"first") + pack(SECRET.encode())
    assert redact(f"see {base64.b64encode(packed).decode()} there") == "see [secret] there"


@pytest.mark.parametrize("before", [PIECE_BYTES - 10, 17 * 1024 * 1024])
def test_long_compressed_data_is_scanned_to_its_end(before):
    packed = gzip.compress(b"x " * (before // 2) + SECRET.encode() + b" x" * 100)
    assert redact(base64.b64encode(packed).decode()) == "[secret]"


@pytest.mark.parametrize("packs", [(gzip.compress,) * 2, (bz2.compress, gzip.compress), (gzip.compress, zlib.compress, lzma.compress)])
def test_compressed_data_inside_compressed_data_is_scanned(packs):
    packed = f"some text {SECRET} and more".encode()
    for pack in packs:
        packed = pack(packed)
    assert redact(f"see {base64.b64encode(packed).decode()} there") == "see [secret] there"


def test_deeply_nested_percent_escapes_are_decoded_at_once():
    nested = "%" + "25" * 200_000
    started = time.monotonic()
    assert redact(f"a {nested}70assword=hunter22abc b") == "a [secret] b"
    assert time.monotonic() - started < 10


def test_the_report_matches_brute_force(spark):
    rng = random.Random(5)
    # Made-up credentials and near misses.
    parts = ["password = 'abcdef12'", "API_KEY:xyz", "apikey=\"Zz9/_.=-\"", "AKIA" + "Q7" * 8, "AKIA" + "Q7" * 7, "0123456789abcdef" * 2, "abcdef12345", "é", "token", "toKEN=="]
    texts = [*ODD_TEXTS, *(rng.choice(["", " ", "\n", "x"]).join(rng.choices(parts, k=rng.randint(1, 8))) for _ in range(300))]
    patterns = [
        ("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    for row in secret_report(documents(spark, texts)).collect():
        text, spans = texts[row.doc_id] or "", []
        for order, (kind, pattern, group, least) in enumerate(patterns):
            found = [m.span() for m in re.finditer(pattern, text) if len(m[group]) >= least]
            assert row[f"n_{kind}"] == len(found)
            spans += [(a, order, f"{kind}:{a}:{b}") for a, b in found]
        listed = [name for _, _, name in sorted(spans)]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(",")) | {""}


def test_short_and_near_misses_are_no_secrets():
    assert find_secrets("token: pass AKIA1234 deadbeef passworK=longenough toKen=longenough")[1] == []


def test_very_long_words_are_scanned_once():
    spans = find_secrets("x" * 200_000 + " " + SECRET + " " + "%" * 200_000)[1]
    assert [(s.kind, s.start) for s in spans] == [("assign", 200_001)]


def test_redaction_keeps_rows_columns_and_lengths(spark):
    frame = documents(spark, [*ODD_TEXTS, f"a {WRAPPED[3]} b", "clean"], every_span="clash", plain_spans=1)
    got = redact_secrets(frame).orderBy("doc_id").collect()
    assert redact_secrets(frame).columns == frame.columns and len(got) == len(ODD_TEXTS) + 2
    assert got[-2].text == "a [secret] b" and got[-2].n_chars == 12
    assert [r.text for r in got[: len(ODD_TEXTS)]] == ODD_TEXTS


def linked_classes(texts):
    """The smallest position in the class of each text, by comparing all texts with each other."""
    runs = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := re.findall(r"[^\x20\x09-\x0D]+", t or "")) else set() for t in texts]
    expected = list(range(len(texts)))
    for i, a in enumerate(runs):
        for j, b in enumerate(runs[:i]):
            if a and b and len(a & b) / len(a | b) >= 0.8 and expected[i] != expected[j]:
                low, high = sorted((expected[i], expected[j]))
                expected = [low if e == high else e for e in expected]
    return expected


def test_near_duplicate_classes_match_brute_force(spark):
    rng = random.Random(3)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = words(rng, rng.choice([8, 60, 200]), 10_000)
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 5, 12):
            changed = list(base)
            for _ in range(edits):
                changed[rng.randrange(len(changed))] = f"new{rng.random()}"
            texts.append("  ".join(changed))
    expected = linked_classes(texts)
    frame = documents(spark, texts, node=1, class_id="clash")
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(frame).collect()}
    assert [got[i] for i in range(len(texts))] == expected
    kept = drop_near_duplicates(frame.union(frame))
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected))
    assert drop_near_duplicates(frame.limit(0)).count() == 0


def test_texts_built_from_the_same_clauses_are_told_apart(spark):
    rng = random.Random(10)
    clauses = [" ".join(words(rng, 30, 100_000)) for _ in range(20)]
    picks = [rng.sample(clauses, rng.randint(8, 16)) for _ in range(60)]
    # Longer and longer starts of one list of clauses: neighbours are alike, the ends of the chain are not.
    picks += [clauses[:n] for n in range(5, 21)] + [picks[0]] * 40
    texts = [" ".join(pick) for pick in picks]
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == linked_classes(texts)


def test_texts_that_differ_by_a_repeated_passage_are_near_duplicates(spark):
    rng, texts = random.Random(9), []
    for _ in range(8):
        base, passage = words(rng, 504, 100_000), words(rng, 110, 100_000)
        texts += [" ".join(base), " ".join(base + passage * 100)]
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, texts)).collect()}
    assert got == {i: i - i % 2 for i in range(16)}


def test_one_text_of_a_class_stays_when_ids_repeat(spark):
    base = words(random.Random(6), 100, 10_000)
    texts = [" ".join(base), " ".join([*base[:-1], "other"]), " ".join([*base[:-2], "another"])]
    for ids in ([7, 7, 9], [None, None, None], [None, 7, 7]):
        rows = [(i, text, "en", "s", None) for i, text in zip(ids, texts)]
        assert drop_near_duplicates(spark.createDataFrame(rows, DOCUMENTS)).count() == 1


def labelled(spark, rng, n=400):
    """Documents of which every fourth has an insult and a name of a group, and their labels."""
    texts = [" ".join([*words(rng, 20), *(["insult", "group"] if i % 4 == 0 else [])]) for i in range(n)]
    return documents(spark, [*texts, *ODD_TEXTS], slots="clash", score=1), spark.range(n).selectExpr("id AS doc_id", "int(id % 4 = 0) AS toxic")


def test_toxicity_on_unseen_documents_and_odd_rows(spark):
    frame, labels = labelled(spark, random.Random(4))
    model = fit_toxicity(frame, labels.where("doc_id < 300").union(labels.selectExpr("doc_id", "CAST(NULL AS int)").limit(3)))
    scores = {r.doc_id: r.p for r in with_toxicity(frame, model, "p").collect()}
    assert all((scores[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400))
    assert len(scores) == 400 + len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores.values())
    assert drop_toxic(frame, model).columns == frame.columns
    assert drop_toxic(frame, fit_toxicity(frame, labels.limit(0))).count() == frame.count()


def test_a_text_is_split_once_for_all_its_terms(spark):
    texts = spark.createDataFrame([(0, None), (1, ""), (2, " 12 -"), (3, "Ab"), (4, "ab, AB ab")], "doc_id int, text string")
    slots = texts.select("doc_id", term_slots(F.col("text")).alias("slots"))
    assert slots._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    found = {r.doc_id: r.slots for r in slots.collect()}
    assert found[0] == found[1] == found[2] == [] and found[3] == found[4] != []


def test_toxicity_learns_pairs_of_terms_that_are_harmless_alone(spark):
    rng = random.Random(11)
    added = [["insult", "group"], ["insult"], ["group"], []]
    frame = documents(spark, [" ".join([*words(rng, 10, 50), *added[i % 4]]) for i in range(1200)])
    labels = spark.range(900).selectExpr("id AS doc_id", "int(id % 4 = 0) AS toxic")
    scores = {r.doc_id: r.p for r in with_toxicity(frame, fit_toxicity(frame, labels), "p").collect()}
    right = [(scores[i] >= 0.3) == (i % 4 == 0) for i in range(900, 1200)]
    assert sum(right) >= 0.95 * len(right)


def test_quality_ranks_clean_texts_above_junk(spark):
    rng = random.Random(5)
    texts = [" ".join(words(rng, 40)) if i % 4 else "### ".join(words(rng, 40)).upper() for i in range(300)]
    frame = documents(spark, [*texts, *ODD_TEXTS], features="clash")
    labels = spark.range(200).selectExpr("id AS doc_id", "int(id % 4 <> 0) AS quality")
    for given in (labels, labels.limit(0), labels.where("quality = 1")):
        model = fit_quality(frame, given)
        scores = {r.doc_id: r.p for r in frame.select("doc_id", model.score(text_features(F.col("text"))).alias("p")).collect()}
        assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == frame.count()
        if given is labels:
            assert all((scores[i] >= 0.3) == (i % 4 != 0) for i in range(200, 300))


def test_raked_weights_meet_all_margins(spark):
    cells = spark.createDataFrame([(a, b, 10 * i + 5) for i, (a, b) in enumerate((a, b) for a in ("x", None, "z") for b in "pq")], "a string, b string, tokens long")
    targets = {
        "a": spark.createDataFrame([("x", 2.0), (None, 1.0), ("z", 1.0), ("absent", 9.0)], "value string, share double"),
        "b": spark.createDataFrame([("p", 0.3), ("q", 0.7)], "value string, share double"),
    }
    rows = rake(cells, targets).collect()
    share = lambda **of: sum(r.weight for r in rows if all(r[k] == v for k, v in of.items()))
    assert share(a="x") == pytest.approx(0.5, rel=2e-3) and share(a=None) == pytest.approx(0.25, rel=2e-3)
    assert share(b="p") == pytest.approx(0.3, rel=2e-3)


def test_sampling_rates_draw_the_budget(spark):
    frame = spark.range(20_000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'big', concat('s', id % 5)) AS source", "10 AS tokens")
    rated = with_sampling_rates(frame, "rate", "tokens", ("source",), budget=0.5).withColumn("copies", copies_drawn(F.col("rate"), F.col("doc_id")))
    assert rated.agg(F.avg("copies")).first()[0] == pytest.approx(0.5, abs=0.02)


def within_supply(supply, shares):
    """Shares in proportion to ``shares``, none above its ``supply``, that add up to one."""
    low, high = 0.0, 1e6
    for _ in range(200):
        factor = (low + high) / 2
        low, high = (factor, high) if sum(min(supply[v], shares[v] * factor) for v in supply) < 1 else (low, factor)
    return {v: min(supply[v], shares[v] * high) for v in supply}


def test_drawn_documents_have_the_target_shares_as_far_as_supply_allows(spark):
    frame = spark.range(60_000).selectExpr(
        "id AS doc_id", "CASE WHEN id % 50 = 0 THEN 'rare' WHEN id % 3 = 0 THEN 'some' ELSE 'big' END AS source",
        "IF(id % 7 = 0 OR id % 100 = 0, 'small', 'main') AS lang", "10 AS tokens",
    )
    for budget in (0.3, 0.8):
        rated = with_sampling_rates(frame, "rate", "tokens", ("source", "lang"), budget).withColumn("copies", copies_drawn(F.col("rate"), F.col("doc_id"))).cache()
        assert rated.agg(F.max("rate")).first()[0] <= 1 and rated.agg(F.max("copies")).first()[0] == 1
        drawn = rated.agg(F.sum("copies")).first()[0]
        assert drawn == pytest.approx(budget * 60_000, rel=0.02)
        for column in ("source", "lang"):
            rows = rated.groupBy(column).agg(F.count("*").alias("n"), F.sum("copies").alias("drawn")).collect()
            wanted = within_supply({r[column]: r.n / (budget * 60_000) for r in rows}, {r[column]: r.n**0.7 for r in rows})
            for row in rows:
                assert row.drawn / drawn == pytest.approx(wanted[row[column]], rel=0.04)
        rated.unpersist()


def test_a_tiny_topic_and_sources_of_one_language_do_not_shrink_the_sample(spark):
    frame = spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id < 2, 1, 0) AS topic", "10 AS tokens",
        "CASE WHEN id % 10 = 0 THEN 'only-fr' WHEN id % 3 = 0 THEN 'only-de' ELSE 'mixed' END AS source",
        "CASE WHEN id % 10 = 0 THEN 'fr' WHEN id % 3 = 0 THEN 'de' WHEN id % 2 = 0 THEN 'fr' ELSE 'en' END AS lang",
    )
    rated = with_sampling_rates(frame, "rate", "tokens")
    assert rated.agg(F.avg("rate")).first()[0] == pytest.approx(0.8, abs=0.002)
    report = {(r.margin, r.value): r for r in shares_reached(rated, "rate", "tokens").collect()}
    assert len(report) == 8
    for margin in ("source", "lang", "topic"):
        rows = [r for key, r in report.items() if key[0] == margin]
        assert sum(r.sample_share for r in rows) == pytest.approx(1) and sum(r.target_share for r in rows) == pytest.approx(1)
    tiny = report["topic", "1"]
    assert tiny.tokens == 20 and tiny.sample_share < tiny.target_share  # it gives all it has


def test_topics_are_fitted_on_every_copy_of_every_text(spark):
    # A third of 12,000 rows is one text; the others are of seven kinds.
    kind = "IF(id % 3 = 0, 'common', concat('kind', id % 7))"
    frame = spark.range(12_000).selectExpr("id AS doc_id", f"{kind} AS kind", f"concat(repeat(concat({kind}, ' '), 9), IF(id % 3 = 0, '', string(id))) AS text")
    topics = with_topics(frame).groupBy("kind").agg(F.collect_set("topic").alias("topics")).collect()
    common = next(r.topics for r in topics if r.kind == "common")
    assert len(common) == 1 and all(common[0] not in r.topics for r in topics if r.kind != "common")


def test_mixture_keeps_columns_and_odd_rows_do_no_harm(spark):
    frame = documents(spark, [*ODD_TEXTS, *(" ".join(words(random.Random(i), 30)) for i in range(100))], topic="clash", rate=1)
    drawn = sample_mixture(frame)
    assert drawn.columns == frame.columns and 0 < drawn.count() <= frame.count()
    assert sample_mixture(frame.limit(0)).count() == 0
