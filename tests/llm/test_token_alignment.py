"""Token alignment against a walk over both token lists, with the tokenizers run on whole texts."""

import hashlib
import os
from collections import Counter

import pytest

from relayline.llm.token_alignment import align_documents

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tokens():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, FILES[0]))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, FILES[1]))

    def both(text):
        found = a.encode(" " + text, add_special_tokens=False)
        sizes_a = [len(t) for t in found.tokens]  # a letter for each byte
        pieces = [b.id_to_piece(i) for i in b.encode(text)]
        bytes_b = [bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode() for p in pieces]
        same = b"".join(bytes_b) == (" " + text).encode()
        return (list(zip(found.ids, sizes_a)), list(zip(b.encode(text), map(len, bytes_b)))) if same else ([], [])

    return both


def walk(a, b):
    """Links and groups of two lists of ids with their sizes."""
    links, groups, i, j, first_a, first_b = [], [], 0, 0, 0, 0
    end_a, end_b = (x[0][1] if x else 0 for x in (a, b))
    while i < len(a):
        links.append((a[i][0], b[j][0]))
        step_a, step_b = end_a <= end_b, end_b <= end_a
        if step_a:
            i += 1
            end_a += a[i][1] if i < len(a) else 0
        if step_b:
            j += 1
            end_b += b[j][1] if j < len(b) else 0
        if step_a and step_b:
            groups.append("|".join(",".join(str(x) for x, _ in part) for part in (a[first_a:i], b[first_b:j])))
            first_a, first_b = i, j
    return links, groups


TEXTS = [
    "The quick brown fox", "The quick brown fox", "Un zorro   marrón\n\nsalta", " edge  spaces ", "日本語のテキスト", "a▁b has the sign for a space",
    "<|endoftext|> </s> are plain text", "tab\tnew\x1cline", "don't 're  it's", "", None, " ", "x" * 3000 + " y", "Ａ ｗｉｄｅ é́",
]


def test_measures_match_a_walk(spark, tokens):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r.doc_id: r for r in align_documents(docs, *(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES)).collect()}
    pairs = {k: tokens(text) if text else ([], []) for k, text in enumerate(TEXTS)}
    walked = {k: walk(*x) for k, x in pairs.items()}
    counts = Counter(link for links, _ in walked.values() for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    for k, (links, groups) in walked.items():
        row = found[k]
        assert (row.n_a, row.n_b) == tuple(map(len, pairs[k])), TEXTS[k]
        assert (row.n_groups, row.n_links) == (len(groups), len(links))
        assert row.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        assert row.count_sum == sum(counts[x] for x in links)
        assert row.n_best == sum(counts[x] == best[x[1]] for x in links)


def test_empty_table_and_extra_columns(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES]
    docs = spark.createDataFrame([(1, "a b", "x", 1)], "doc_id long, text string, key string, copies int")
    assert align_documents(docs, *files).first().n_a == 2
    assert align_documents(docs.limit(0), *files).collect() == []
