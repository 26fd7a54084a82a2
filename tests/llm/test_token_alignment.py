import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from opsight.llm.token_alignment import align_tokenizers

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def direct(rows):
    """The same rows from whole texts, with the tokenizers' own libraries and plain loops."""
    a_tool = Tokenizer.from_file(FILES[0])
    a_tool.encode_special_tokens = True
    b_tool = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    sign = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    a_bytes = {i: bytes(sign[c] for c in t) for t, i in a_tool.get_vocab(with_added_tokens=False).items() if all(c in sign for c in t)}
    done, links = [], Counter()
    for doc_id, text in rows:
        a = a_tool.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_tool.encode(text) if text else []
        parts = ([a_bytes[i] for i in a],
                 [bytes([int(b_tool.id_to_piece(i)[3:5], 16)]) if b_tool.is_byte(i) else b_tool.id_to_piece(i).replace("▁", " ").encode() for i in b])
        if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
            done.append((doc_id, [], [], [], []))
            continue
        i = j = 0
        end_a, end_b, own, groups, first = len(parts[0][0]), len(parts[1][0]), [], [], (0, 0)
        while True:
            own.append((a[i], b[j]))
            low = min(end_a, end_b)
            if end_a == end_b:
                groups.append(",".join(map(str, a[first[0]:i + 1])) + "|" + ",".join(map(str, b[first[1]:j + 1])))
                first = (i + 1, j + 1)
                if i + 1 == len(a):
                    break
            if end_a == low:
                i += 1
                end_a += len(parts[0][i])
            if end_b == low:
                j += 1
                end_b += len(parts[1][j])
        links.update(own)
        done.append((doc_id, a, b, groups, own))
    best = {}
    for (_, b), n in links.items():
        best[b] = max(best.get(b, 0), n)
    return [(d, len(a), len(b), len(g), len(own), sum(links[p] == best[p[1]] for p in own), sum(links[p] for p in own),
             hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for d, a, b, g, own in done]


@pytest.fixture(scope="module")
def files():
    return [open(f, "rb").read() for f in FILES]


def test_alignment_matches_direct_encoding(spark, odd, files):
    given = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").limit(150).collect()]
    # Made-up texts: every kind of white space, marks of the tokenizers themselves, long runs and repeated rows.
    made = ["", None, " ", "  ", "a", " a ", "a  b   c    ", "line\n  next\r\n\r\n end \t x", "nbsp  wide　   thin  x\u0085 y",
            "under▁score", "<|endoftext|> <s> </s> <0x41>", "it's they'll I'D 'S", "tab\t tab", "zero\u0000byte", "sep\u001c \u001f x",
            "​ ﻿ x", "café naïve « x »", "\U0001f600 \U0001f468‍\U0001f469", "1234567 12 3.14", "long" * 20000,
            "word " * 5000, "ﬁ ½ ① é a", "\n", "\n \n", "end of text   \n ", "two words", "two words"]
    rows = given + [(100000 + i, t) for i, t in enumerate(made)] + [(None, "no id"), (5, "same id"), (5, "same id")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, home int, a string")
    got = [tuple(r) for r in align_tokenizers(docs, *files).collect()]
    assert sorted(map(str, got)) == sorted(map(str, direct(rows)))
    assert sum(r[7] != "" for r in got) > 150


def test_no_documents_no_alignment(spark, files):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
