"""Near copies, leaks, pseudonyms, token counts and packing against brute force."""

from __future__ import annotations

import os
import random
import re
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sondeo.llm import decontamination, edits, packing, pseudonyms, simhash, tokens
from sondeo.llm.components import connected_components

DOCS = "doc_id long, text string, fingerprint string"  # the last column clashes with a result's name


def groups_by_pairs(prints, bits):
    label = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if bin(prints[a] ^ prints[b]).count("1") <= bits and label[a] != label[b]:
                label = [label[b] if x == label[a] else x for x in label]
    return {frozenset(k for k in range(len(prints)) if label[k] == x) for x in label}


@pytest.mark.parametrize("bits,crowd", [(3, 500), (3, 2), (2, 2), (1, 500)])
def test_links_connect_what_pairs_connect(spark, bits, crowd):
    draw = random.Random(bits)
    prints = {draw.getrandbits(64) for _ in range(60)}
    for base in list(prints)[:12]:
        for _ in range(12):
            base ^= sum(1 << k for k in draw.sample(range(64), draw.randint(1, bits + 1)))
            prints.add(base)
    prints = sorted(prints)
    rows = [(int(np.uint64(p).astype(np.int64)), k) for k, p in enumerate(prints)]
    found = simhash.links(spark.createDataFrame(rows, "fingerprint long, node long"), bits, crowd)
    assert all(bin(prints[r.a] ^ prints[r.b]).count("1") <= bits for r in found.collect())
    label = {k: k for k in range(len(prints))} | {r.node: r.component for r in connected_components(found).collect()}
    assert {frozenset(k for k in label if label[k] == x) for x in label.values()} == groups_by_pairs(prints, bits)


def test_near_duplicates_of_odd_rows(spark):
    rows = [(5, "Same   text\nhere now", "x"), (2, "same text HERE now", "y"), (9, None, None), (7, "", None), (8, " \t", None),
            (4, "short", None), (4, "short", None), (None, "short", None)]
    found = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect())
    assert found == [(0, 4), (2, 2), (4, 4), (4, 4), (5, 2), (7, 7), (8, 7), (9, 7)]
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_leaks_tolerate_substitutions(spark):
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    item = [word() for _ in range(30)]
    changed = [word() if k % 5 == 4 else w for k, w in enumerate(item)]
    around = [word() for _ in range(300)]
    rows = [(1, " ".join(around + item + around)), (2, "; ".join(w.upper() for w in around[:9] + changed)), (3, " ".join(around)),
            (4, None), (5, ""), (6, " ".join(item[:6])), (1, " ".join(around + item + around))]
    docs = spark.createDataFrame([(*r, None) for r in rows], DOCS)
    bench = spark.createDataFrame([(10, " ".join(item)), (11, None), (12, "two words"), (13, " ".join(item[3:16]))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.score, r.first_word, r.end_word) for r in decontamination.leaks(docs, bench).collect()}
    assert found[1, 10] == (30, 300, 330)
    assert set(found) == {(1, 10), (1, 13), (2, 10)}
    assert decontamination.leaks(docs, bench.limit(0)).count() == decontamination.leaks(docs.limit(0), bench).count() == 0


def test_leaks_of_any_length_and_place(spark):
    draw = random.Random(9)
    words = lambda n: ["".join(draw.choices("abcdefgh", k=7)) for _ in range(n)]
    long, six, ten, even = words(100), words(6), words(10), words(15)
    one_changed = ten[:4] + words(1) + ten[5:]
    three_changed = [words(1)[0] if k in (3, 8, 13) else w for k, w in enumerate(even)]
    half = words(40) + ten[:5] + words(40) + six[:5]
    around = words(30)
    texts = [around + long + around + long, around + six + around, around + one_changed, around + three_changed, half, around + long[:60] + words(3) + long[63:]]
    docs = spark.createDataFrame([*enumerate(map(" ".join, texts)), (0, " ".join(words(50)))], "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(map(" ".join, [long, six, ten, even]))], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.score, r.first_word, r.end_word) for r in decontamination.leaks(docs, bench).collect()}
    assert {f for f in found if f[0] in (0, 1, 5)} == {(0, 0, 100, 30, 130), (0, 0, 100, 160, 260), (1, 1, 6, 30, 36), (5, 0, 91, 30, 130)}
    assert {f[:2] for f in found if f[0] in (2, 3, 4)} == {(2, 2), (3, 3)}


def test_pseudonyms_keep_format_and_links(spark):
    # made-up personal data
    text = "ana@mail.example.com 4111 1111 1111 1111 2001-02-28 GB82WEST12345698765432 10.0.0.1 +1 (212) 555-0123 31/02/2001"
    new, spans = pseudonyms.pseudonymise(text, b"key")
    assert [s[0] for s in spans] == ["email", "card", "date", "iban", "address", "phone"]
    assert not set(text.split()[:3]) & set(new.split()) and new.endswith(" 31/02/2001")
    card, day, iban = (new[a:b] for _, a, b in spans[1:4])
    assert pseudonyms._luhn(card.replace(" ", "")) == 0 and [len(p) for p in card.split()] == [4] * 4
    assert date.fromisoformat(day) and pseudonyms._iban_rest(iban) == 1
    assert pseudonyms.pseudonymise("again 2001-02-28", b"key")[0] == f"again {day}"
    mistyped = "4111111111111112 ١٢٣-٤٥-٦٧٨٩ 1234567890123"
    assert pseudonyms.pseudonymise(mistyped, b"key") == (mistyped, [])
    assert pseudonyms.pseudonymise("12 4111111111111111 34", b"key")[1] == [("card", 3, 19)]
    for hidden in ("AT611904300234573201 EUR", "ES91 2100 0418 4502 0005 1332 BIC", "иван@пример.com", "δήμος.1@θάλασσα.gr"):
        new, spans = pseudonyms.pseudonymise(hidden, b"key")
        assert len(spans) == 1 and hidden[:spans[0][2]] != new[:spans[0][2]] and hidden[spans[0][2]:] == new[spans[0][2]:]
        assert not set(re.findall(r"\w{4,}", hidden[:spans[0][2]])) & set(re.findall(r"\w{4,}", new))
    assert len({pseudonyms.permute(k, 777, b"key") for k in range(777)}) == 777
    assert sorted(pseudonyms.permute_text(f"{k:03d}", b"k", b"") for k in range(1000)) == [f"{k:03d}" for k in range(1000)]
    rows = spark.createDataFrame([(None,), ("",), ("clean text, v1.2.3",)], "text string")
    assert [r.text for r in rows.select(pseudonyms.pseudonyms(F.col("text"), b"key").alias("p")).select("p.text").collect()] == [
        None, "", "clean text, v1.2.3"]


def test_token_tree_equals_encoding_anew(monkeypatch):
    encoder = edits.encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    monkeypatch.setattr(edits, "LEAF", 5)
    monkeypatch.setattr(edits, "BLANK", re.compile(edits.BLANK.pattern.replace("100000", "3")))  # the shortcut for long white space
    draw = random.Random(1)
    parts = ["a", "b'", " ", "  ", "\n", "é", "7", "!", " the", "'s", "\n\n"]
    for _ in range(60):
        text = "".join(draw.choices(parts, k=draw.randint(0, 80)))
        tree = edits.TokenTree(text, encoder)
        for _ in range(8):
            start = draw.randint(0, len(text))
            end, new = min(len(text), start + draw.randint(0, 20)), "".join(draw.choices(parts, k=draw.randint(0, 6)))
            text = text[:start] + new + text[end:]
            tree.replace(start, end, new)
            assert (tree.text, tree.total) == (text, len(encoder.split.encode_ordinary(text)))


def test_token_counts_of_very_long_white_space(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = ["a" + " " * 1_500_000 + "b", "\n" * 1_200_000, "x\nsame line\nsame line\ny", None]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    counts = rows.select("doc_id", edits.edited_counts(F.col("text"), edits.line_edits(F.col("text")), path).alias("c")).select("doc_id", "c.*")
    found = {r.doc_id: r for r in counts.collect()}
    assert found[0].tokens == 1_500_001 and found[1].tokens == 600_000 and found[2].text == "x\nsame line\ny" and found[3].tokens == 0


def test_word_encoder_equals_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = tokens.WordEncoder(path)
    for text in ["Don't STOP, the Straße!!", "é é İ ΣΑΣ", "<|endoftext|> a\x1cb \x85 c", "", "ªº ½ 12 3a'", "😀a b..."]:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == np.array(ids, np.uint32).tobytes()


def test_packing_is_gapless_and_tight(spark):
    draw = random.Random(4)
    lengths = [draw.choice([3, 3, 3, draw.randint(1, 64), 64]) for _ in range(3000)]
    rows = spark.createDataFrame([(k // 2, n, "extra") for k, n in enumerate(lengths)], "doc_id long, length long, offset string")
    placed = packing.pack(rows, ["doc_id", "length"], 64).collect()
    held = {}
    for r in placed:
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in map(sorted, held.values()):
        assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and sum(places[-1]) <= 64
    assert len(placed) == 3000 and len(held) <= -(-sum(lengths) // 64) + 2
    assert packing.pack(rows.limit(0), ["doc_id"], 64).count() == 0


def test_documents_are_cut_into_pieces(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", None), (3, "word " * 5000, None)], DOCS)
    found = sorted((r.doc_id, r.piece, r.start, r.length) for r in packing.pack_digest(docs).collect())
    assert found == [(1, 0, 0, 1), (2, 0, 0, 1), (3, 0, 0, 2048), (3, 1, 2048, 2048), (3, 2, 4096, 905)]


def test_packed_sequences_hold_the_tokens(spark):
    texts = ["some short text", "word " * 5000, None, "another text"]
    encode = tokens.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode
    packed = corpus_pipeline.pack(spark, spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], DOCS), "")
    found = {}
    for r in packed.orderBy("doc_id", "piece").collect():
        assert len(r.ids) == 4 * r.length
        found[r.doc_id] = found.get(r.doc_id, b"") + r.ids
    assert found == {k: encode(t) + bytes(4) for k, t in enumerate(texts)}


def test_one_of_each_group_stays(spark):
    copied = " ".join(f"word{k}" for k in range(80))
    rows = [(5, copied, "a"), (5, copied, "a"), (None, copied, None), (7, copied.upper(), None), (5, "another text under one id", None),
            (None, "no id of its own", None), (None, "no id of its own", None), (8, None, None), (9, "", None)]
    kept = corpus_pipeline.keep_one_copy(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted((r.doc_id or 0, (r.text or "")[:7]) for r in kept) == [(0, "no id o"), (5, "another"), (5, "word0 w"), (8, "")]
    assert corpus_pipeline.keep_one_copy(spark, spark.createDataFrame([], DOCS), "").count() == 0


def test_hidden_data_keeps_the_other_columns(spark):
    docs = spark.createDataFrame([(1, "write to ana@mail.example.com", 29, "x"), (2, None, None, None)],  # an invented address
                                 "doc_id long, text string, n_chars long, source string")
    found = {r.doc_id: r for r in corpus_pipeline.hide_personal_data(spark, docs, "").collect()}
    assert found[1].text.startswith("write to ") and "ana@" not in found[1].text and (found[1].n_chars, found[1].source) == (29, "x")
    assert found[2].text is None and found[2].n_chars is None


def test_leaks_without_doc_id_are_dropped(spark, tmp_path):
    passage = " ".join(f"word{k}" for k in range(20))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"before {passage} after", None), (None, "clean text", None), (None, None, None), (3, passage, None), (4, "clean text", None)]
    kept = corpus_pipeline.drop_leaks(spark, spark.createDataFrame(rows, DOCS), str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, ""), (0, "clean text"), (4, "clean text")]
