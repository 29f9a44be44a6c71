"""Operators on texts against brute-force versions, on small rows with odd cases among them."""

import collections
import dataclasses
import random
import re
import time

import numpy as np
import pytest

import corpus_pipeline
from relayline.llm import decontamination, main_text, near_duplicates, personal_data, quality, secret_scan
from relayline.llm.components import connected_components
from relayline.llm.repeated_passages import remove_repeats
from relayline.sinks.versioned import VersionedTable

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, component long, kept string"


def _prose(rng, size):
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(2, 8))) for _ in range(size))


@pytest.fixture(scope="module")
def corpus():
    """Invented texts with copies, near copies, a shared passage, repeats, nulls and blanks."""
    rng = random.Random(5)
    texts = [_prose(rng, rng.randint(1, 300)) for _ in range(25)]
    passage = _prose(rng, 60)
    texts += [f"{_prose(rng, 20)} {passage} {_prose(rng, 20)}" for _ in range(8)]
    base = _prose(rng, 150).split()
    for _ in range(8):
        copy = list(base)
        copy[rng.randrange(150)] = "changed"
        texts.append(" ".join(copy))
    texts += [texts[3], texts[3].upper(), None, "", " \n\t", "one", "one", "a b c", "x " * 400, "line\nline\n\nline", passage]
    rng.shuffle(texts)
    return [(k, text, 7, "clash") for k, text in enumerate(texts)]


def test_quality_measurements_match_brute_force(spark, corpus):
    rows = {r.doc_id: r for r in quality.quality_ledger(spark.createDataFrame(corpus, SCHEMA)).collect()}
    for doc_id, text, *_ in corpus:
        words = WORD.findall(text or "")
        windows = list(zip(words, words[1:], words[2:]))
        counts = collections.Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = rows[doc_id]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_repeat_words, row.n_dup_lines) == (len(covered), len(lines) - len(set(lines)))
        assert bool(row.failed & 1) == (len(words) < 50)


def test_ablation_counts_documents_that_one_rule_alone_rejects(spark, corpus):
    ledger = quality.quality_ledger(spark.createDataFrame(corpus, SCHEMA))
    failed = [r.failed & quality.BASE_POLICY.mask for r in ledger.collect()]
    found = {r.rule: (r.n_failing, r.n_rejected_by_it_alone) for r in quality.ablations(ledger, quality.BASE_POLICY).collect()}
    assert found["few_words"] == (sum(f & 1 > 0 for f in failed), sum(f == 1 for f in failed))


def test_secrets_are_scanned_once_and_found_at_every_path(spark):
    # The credentials are made up for this test.
    texts = ["token: token: abcdef", 'password = "hunter2222"', "AKIA" + "Z9" * 8 + " x", "é" + "0f" * 12, None, "", "plain"]
    rows = [(k, text) for k, text in enumerate(texts + texts)]
    versions = secret_scan.addressed(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")
    ledger = secret_scan.scan_unseen(versions)
    assert ledger.count() == 6  # null and empty are the same content
    assert secret_scan.scan_unseen(versions, ledger).isEmpty()
    found = {r.path: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.findings_by_path(versions, ledger).collect()}
    expected = [[], [("assign", 0, 22)], [("access", 0, 20)], [("hex", 1, 25)], [], [], []]
    assert [found[k] for k in range(14)] == expected + expected


def test_a_stored_ledger_spares_known_texts_and_rules(spark, work):
    # The credentials are made up for this test.
    ledger, old = VersionedTable(spark, work), secret_scan.RULES
    newer = (*old[:2], dataclasses.replace(old[2], version=2, pattern="[0-9a-f]{30,}"), *old[3:])

    def run(texts, rules):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        versions = secret_scan.addressed(docs, "doc_id", "text")
        rows = secret_scan.update_ledger(ledger, versions, rules)
        found = {r.path: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.findings_by_path(versions, rows, rules).collect()}
        return found, [sorted(r.rules) for r in ledger.read(paths=ledger.current_paths()[-1:]).collect()]

    every = sorted(rule.key for rule in old)
    texts = ["token=abcdef " + "0f" * 13, "", "0f" * 15]
    first = {0: [("assign", 0, 12), ("hex", 13, 39)], 1: [], 2: [("hex", 0, 30)]}
    assert run(texts, old) == (first, [every] * 3)
    assert run([*texts, "secret: abcdef"], old) == ({**first, 3: [("assign", 0, 14)]}, [every])
    assert run(texts, newer) == ({**first, 0: [("assign", 0, 12)]}, [["hex@2"]] * 3)
    assert run(texts, old) == (first, [])


def test_repeated_bytes_match_brute_force(spark, corpus):
    found = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(corpus, SCHEMA)).collect()}
    first = {}
    for doc_id, text, *_ in corpus:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - 49):
            if first.setdefault(raw[k : k + 50], doc_id) < doc_id:
                gone[k : k + 50] = True
        assert bytes(found[doc_id].kept) == np.frombuffer(raw, np.uint8)[~gone].tobytes()
        assert sum(s.end - s.start for s in found[doc_id].removed) == gone.sum()


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    sets, group = {}, {}
    for doc_id, text, *_ in corpus:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        group[doc_id] = doc_id
    for a in sets:
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = near_duplicates.near_duplicates(spark.createDataFrame(corpus, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), group[k]) for k in sets}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(90, 80), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{k: 0 for k in range(41)}, 80: 80, 90: 80}


def test_altered_benchmark_items_are_found(spark):
    rng = random.Random(2)
    items = [(k, _prose(rng, rng.randint(12, 50))) for k in range(20)] + [(20, None), (21, ""), (22, "too short")]
    rows = []
    for k, text in items[:20]:
        words = text.split()
        words[rng.randrange(len(words))] = "other"
        rows += [(k, f"{_prose(rng, 80)} {' '.join(words)} {_prose(rng, 80)}"), (k + 100, _prose(rng, 200))]
    docs = spark.createDataFrame([*rows, (300, None), (301, "")], "doc_id long, text string")
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k in range(20)}


def test_copies_with_the_most_edits_are_found_wherever_the_edits_lie(spark):
    rng = random.Random(4)
    items, rows = [], []
    for size in (8, 15, 34, 59, 300, 700):
        words = _prose(rng, size).split()
        items.append((size, " ".join(words)))
        edits = size // 5
        for places in (range(edits), range(size - edits, size), range(2, size, 5), rng.sample(range(size), edits)):
            changed = set(list(places)[:edits])
            for change in ("other", "", "{} more"):
                copy = " ".join(change.format(w) if k in changed else w for k, w in enumerate(words))
                rows.append((len(rows), f"{_prose(rng, 90)} {copy} {_prose(rng, 90)}", size))
    docs = spark.createDataFrame(rows, "doc_id long, text string, size long")
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(doc_id, size) for doc_id, _, size in rows}
    assert all(r.edits <= r.n_words // 5 for r in found)


def test_short_benchmark_items_are_found_as_exact_copies_and_marked(spark, tmp_path):
    items = [(1, "Who wrote the old play?"), (2, "seven"), (3, "one two three four five six seven eight")]
    texts = ["so who wrote\nthe old play? they", "so who wrote the new play? they", "one two three 4 five six seven eight", "who wrote", "seven"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.edits, r.is_short) for r in found} == {(0, 1, 0, True), (2, 2, 0, True), (2, 3, 1, False), (4, 2, 0, True)}
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    assert {r.doc_id for r in corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path)).collect()} == {0, 1, 3, 4}


def test_personal_data_is_found_and_replaced(spark):
    # The addresses and numbers are made up for this test.
    rows = [(1, "write a.b@c.org or call (415) 555-1234"), (2, None), (3, ""), (4, "version 3.0 of 2024-05-06"), (5, "ip 10.0.0.1 é +1 (017) 555-7713.")]
    clean = personal_data.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.text for r in clean] == [
        "write [EMAIL] or call [PHONE]", None, "", "version 3.0 of 2024-05-06", "ip [IP] é [PHONE].",
    ]


def test_strict_spans_match_plain_patterns():
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices("a1@.+- ()25x", k=rng.randint(1, 40)))
        emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [s[1:] for s in personal_data.strict_spans(text) if s.kind == "email"] == emails


@pytest.mark.parametrize(
    "page, text",
    [
        ("<nav><a href=x>Home</a></nav><article><h1>T&amp;C</h1><p>Some <b>bo</b>ld\n text<p>End.</article><footer>f</footer>", "T&C Some bold text End."),
        ("<main><p>Kept</p><div class='user-comments'><p>Gone</p></div><form>Gone</form><p>too</p></main><aside>Gone</aside>", "Kept too"),
        (f"<ul><li><a href=x>Menu</a></ul><p>{'Long text. ' * 20}</p><p>Short.</p><div id=sidebar>Gone</div>", "Long text. " * 20 + "Short."),
        (
            f"<div>\n <p>{'Long text. ' * 20}</p>\n <ul>\n" + "  <li>Yes.</li>\n  <li>&nbsp;</li>\n" * 9 + f" </ul>\n <p>{'More text. ' * 20}</p>\n</div>",
            "Long text. " * 20 + "Yes. " * 9 + ("More text. " * 20).strip(),
        ),
        ("<p>Boats</p>" + "<p><a href=x>Menu</a></p>" * 4 + "<h1>Sold</h1>\n<p>The boat is gone.</p>", "Sold The boat is gone."),
        ("", ""),
        ("<article>", ""),
        ("no markup", "no markup"),
    ],
)
def test_main_text_of_pages(page, text):
    assert main_text.main_text(page) == text


def test_page_columns_may_clash(spark):
    pages = spark.createDataFrame([(1, "<article>x</article>", "old"), (2, None, None)], "page_id long, html string, text string")
    assert [tuple(r) for r in main_text.extract(pages).collect()] == [(1, "x"), (2, "")]


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicates(docs).isEmpty()
    assert remove_repeats(docs).isEmpty()
    assert decontamination.find_passages(docs, items).isEmpty()
    assert personal_data.redact(docs).isEmpty()
    assert quality.quality_ledger(docs).isEmpty()


def test_dense_texts_take_time_in_proportion(spark):
    # Made-up hexadecimal strings and a made-up page: minutes each if every match or tag looked at all others.
    count = 100_000
    word = "0123456789abcdef" * 2
    docs = spark.createDataFrame([(1, f"{word} " * count + "é " + word)], "doc_id long, text string")
    started = time.monotonic()
    spans = secret_scan.scan_unseen(secret_scan.addressed(docs, "doc_id", "text")).selectExpr("size(spans) n", "element_at(spans, -1) last").first()
    assert spans.n == count + 1 and (spans.last.start, spans.last.end) == (33 * count + 2, 33 * count + 34)
    page = "<article>" + "<i>x</b>" * count + "</article>"
    assert len(main_text.main_text(page)) == count
    text = "a@b.org " * count
    found = [personal_data.Span("email", 8 * k, 8 * k + 7) for k in range(count)]
    assert personal_data.redacted(text, found) == "[EMAIL] " * count
    assert time.monotonic() - started < 60


def test_documents_on_one_template_are_compared_once_their_own_words_agree(spark):
    rng = random.Random(8)
    template = _prose(rng, 150)
    texts = [f"{_prose(rng, 50)} {template}" for _ in range(40)]
    texts += [f"{texts[0]} {_prose(rng, 20)}", f"{_prose(rng, 4)} {texts[1]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {**{k: k for k in range(40)}, 40: 0, 41: 1}


def test_pipeline_keeps_what_every_stage_keeps(spark, tmp_path):
    # All texts are invented for the test.
    rng = random.Random(2)
    item = _prose(rng, 40)
    clean = [_prose(rng, 120) for _ in range(4)]
    texts = [clean[0], clean[1], clean[2] + " write a.b@c.org", clean[3], clean[0], f"{clean[1]} more", "too short", f"{_prose(rng, 80)} {item}", None]
    rows = [(k, text, "en", "web", len(text or ""), "own") for k, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, strict_spans string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert set(docs.columns) == {"doc_id", "text", "lang", "source", "n_chars", "strict_spans"}
    kept = {r.doc_id: (r.text, r.n_chars, r.strict_spans) for r in docs.collect()}
    assert set(kept) == {0, 1, 2, 3}
    assert kept[2] == (clean[2] + " write [EMAIL]", len(clean[2]) + 14, "own")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {0, 1, 2, 3}
