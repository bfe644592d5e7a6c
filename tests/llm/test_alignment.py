"""Links between the tokens of two tokenizers, against a plain version that compares all tokens of a text."""

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from parcelmark.llm.alignment import token_alignment
from parcelmark.llm.token_ids import byte_level_ids, byte_of_character

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _plain(texts):
    tokenizer, model, byte = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B), byte_of_character()
    tokenizer.encode_special_tokens = True
    found = []
    for text in texts:
        a = b = []
        if text:
            ids = tokenizer.encode(" " + text, add_special_tokens=False).ids
            a = [(i, bytes(byte[c] for c in tokenizer.id_to_token(i))) for i in ids]
            b = [(i, bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode())
                 for i in model.encode(text) for p in [model.id_to_piece(i)]]
            if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == f" {text}".encode():
                a = b = []
        groups, sides, ends = [], ([], []), [0, 0]
        todo = [list(a), list(b)]
        while todo[0] or todo[1]:
            side = 0 if ends[0] <= ends[1] and todo[0] else 1
            token, spelled = todo[side].pop(0)
            sides[side].append(token)
            ends[side] += len(spelled)
            if ends[0] == ends[1]:
                groups.append(sides)
                sides = ([], [])
        found.append((len(a), len(b), groups, Counter((x, y) for g in groups for x in g[0] for y in g[1])))
    docs = Counter(pair for *_, links in found for pair in links)
    most = {}
    for (x, _), n in docs.items():
        most[x] = max(n, most.get(x, 0))
    rows = []
    for n_a, n_b, groups, links in found:
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        rows.append((n_a, n_b, len(groups), sum(links.values()), sum(n for p, n in links.items() if docs[p] == most[p[0]]),
                     sum(n * docs[p] for p, n in links.items()), hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return rows


ODD = [None, "", " ", "\n", "word", "word", "two  spaces and\ttabs \r\n end ", "▁ is a mark of its own", "<|endoftext|> and <s> are text", "naïve 中文 \U0001f600 ไทย",
       "é   　x", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "0123456789 " * 700, "thisisonelongwordwithoutanyspace" * 90]


def test_links_equal_those_of_a_plain_comparison(spark, texts, small_dir):
    some = [r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    every = ODD + some
    got = {r["doc_id"]: tuple(r)[1:] for r in token_alignment(texts(every).repartition(5), A, B).collect()}
    assert [got[i] for i in range(len(every))] == _plain(every)


def test_empty_table_and_repeated_or_null_ids(spark):
    docs = spark.createDataFrame([(None, "a word", 1), (7, "a word", 2), (7, "a word", 2)], "doc_id long, text string, place long")
    rows = token_alignment(docs, A, B).collect()
    assert sorted(str(r["doc_id"]) for r in rows) == ["7", "7", "None"]
    assert {(r["n_groups"], r["n_links"], r["n_best"], r["count_sum"]) for r in rows} == {(2, 2, 2, 6)}
    assert token_alignment(docs.where("false"), A, B).collect() == []


def test_fast_ids_equal_those_of_the_tokenizer():
    tokenizer = Tokenizer.from_file(A)
    for text in [t for t in ODD if t] + [" " * 200_000 + "x"]:
        assert byte_level_ids(A).encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
