"""Token alignment against brute force over the two libraries, on odd texts made up for the tests."""

import os
from collections import Counter

import pytest

from panelcast.llm import token_alignment
from panelcast.llm.piece_encoding import default_model

TEXTS = [None, "", " ", "  two  spaces \n and  more　 x ", "a ▁ mark", "says <|endoftext|> here", "don't 123 \x00 🙂🙂 ñandú", "the same words",
         "the same words", "the same other words", "the " * 500]


def spelled(token, sizes={}):
    """Bytes behind a byte-level token: printable bytes stand for themselves, the others follow from U+0100 on."""
    if not sizes:
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]
        sizes |= {chr(b): b for b in own} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in own)}
    return bytes(sizes[c] for c in token)


def brute_force(path, model):
    """Groups as written, and links, of every text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    bytewise, pieces = Tokenizer.from_file(path), SentencePieceProcessor(model_file=model)
    bytewise.encode_special_tokens = True
    out = []
    for text in TEXTS:
        a, b = bytewise.encode(" " + (text or ""), add_special_tokens=False).ids, pieces.encode(text or "")
        parts = ([spelled(bytewise.id_to_token(i)) for i in a],
                 [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [pieces.id_to_piece(i)]])
        groups = []
        if text and b"".join(parts[0]) == b"".join(parts[1]) == b" " + text.encode():
            at, group = [0, 0], ([], [])
            for i, part in zip(a, parts[0]):
                group[0].append(i)
                at[0] += len(part)
                while at[1] < at[0]:
                    group[1].append(b[sum(len(g[1]) for g in groups) + len(group[1])])
                    at[1] += len(parts[1][sum(len(g[1]) for g in groups) + len(group[1]) - 1])
                if at[0] == at[1]:
                    groups.append(group)
                    group = ([], [])
        out.append(groups)
    return out


@pytest.mark.parametrize("block_bytes", [8 << 20, 40])
def test_alignment_equals_brute_force(spark, block_bytes):
    path, model = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), default_model()
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, block string, a long")
    aligned = token_alignment.align_tokens(docs, "text", path, model, block_bytes)
    rows = {r["doc_id"]: r for r in token_alignment.count_links(aligned).collect()}
    groups = brute_force(path, model)
    links = [[(a, b) for left, right in g for a in left for b in right] for g in groups]
    count = Counter(pair for found in links for pair in set(found))
    best = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    assert [bool(g) for g in groups] == [False, False, True, True, False, *[True] * 6] and len(rows) == len(TEXTS)
    for i, r in rows.items():
        assert r["groups"] == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups[i]) and r["a"] == 5
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (
            sum(len(a) for a, _ in groups[i]), sum(len(b) for _, b in groups[i]), len(groups[i]), len(links[i]))
        assert r["count_sum"] == sum(count[p] for p in links[i]) and r["n_best"] == sum(count[p] == best[p[0]] for p in links[i])


def test_an_empty_table_stays_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert token_alignment.count_links(token_alignment.align_tokens(docs, "text", path, default_model())).count() == 0
