"""Training-data operators against brute force, round trips and odd rows. All rows are made up."""

import collections
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import types as T
from tokenizers import Tokenizer

from reviewlens.llm import (
    ball_tree,
    byte_pairs,
    chat,
    mixing,
    near_duplicates,
    nearest,
    personal_data,
    token_files,
)

DOCUMENT = "doc_id long, text string, source string"
WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "en", "ir", "ost", "umble")]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = sentence(rng, 80).split()
    out = ["", None, " \n", "one two", "ONE two", "a b c d e", sentence(rng, 20_000)]
    for _ in range(60):  # near copies with up to 8 changed words
        words = list(base)
        for _ in range(rng.randint(0, 8)):
            words[rng.randrange(80)] = rng.choice(WORDS)
        out.append(" ".join(words))
    return out + [base and " ".join(base)] * 5 + [sentence(rng, rng.randint(1, 60)) for _ in range(60)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENT)


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(documents, texts, nothing):
    sets = [shingle_set(t) for t in texts]
    component = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and 100 * common >= 75 * len(a | sets[j]):
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(documents).collect()}
    assert got == {i: (len(s), component[i]) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_large_groups_are_compared_in_blocks(documents, monkeypatch):
    whole = set(map(tuple, near_duplicates.near_duplicates(documents).collect()))
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 7)
    assert set(map(tuple, near_duplicates.near_duplicates(documents).collect())) == whole


def test_odd_sketches_estimate_high_similarity():
    rng = np.random.RandomState(0)
    values = rng.randint(0, 2**62, 1100).astype(np.uint64) * np.uint64(3)
    sketches = [near_duplicates.odd_sketch(near_duplicates.minhash(np.sort(v))) for v in (values[:1000], values[100:])]
    different = np.bitwise_count((sketches[0] ^ sketches[1]).view(np.uint64)).sum()
    assert abs(near_duplicates.estimated_similarity(different) - 900 / 1100) < 0.12


def test_dropping_copies_keeps_one_row_each(spark):
    rows = [(3, "a b c", "x"), (1, "a b c", "x"), (1, "a b c", "x"), (None, "a b c", "x"), (None, None, None), (5, "", "x")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert sorted((r.doc_id or 0) for r in kept) == [0, 0, 1, 5]


def test_different_texts_of_one_id_both_stay(spark):
    rng = random.Random(2)
    one, other = sentence(rng, 30), sentence(rng, 30)
    table = spark.createDataFrame([(1, one, "x"), (1, other, "x"), (2, one, "x")], DOCUMENT)
    kept = near_duplicates.drop_near_duplicates(table).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([(1, one), (1, other)])


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.RandomState(1)
    x = rng.randn(400, 8)
    x[50:90] = x[50]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1020, [float("nan")] * 8), (1040, [None] * 8), (1060, [0.0] * 8), (1080, [float("inf")] * 8)]
    return x, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def best(x, ids, own, query, k):
    scores = x @ query
    others = [i for i in np.lexsort((ids, -scores)) if ids[i] != own]
    return [(int(ids[i]), scores[i]) for i in others[:k]]


def test_ball_trees_find_the_exact_best(vectors, monkeypatch):
    from reviewlens.llm import vector_blocks

    monkeypatch.setattr(vector_blocks.search_blocks, "__defaults__", (64,))
    x, table = vectors
    whole = np.vstack([np.floor(256 * x), np.zeros((1, 8))])
    ids = np.array([*range(400), 1060])
    got = collections.defaultdict(list)
    for r in ball_tree.top_inner_products(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    assert got == {int(q): best(whole, ids, q, v, 5) for q, v in zip(ids, whole) if q % 20 == 0}


def test_nearest_neighbours_reach_their_recall(vectors):
    x, table = vectors
    got = collections.defaultdict(set)
    for r in nearest.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10).collect():
        got[r.query_id].add(r.vec_id)
    truth = {q: {i for i, _ in best(x, np.arange(400), q, x[q], 10)} for q in range(0, 400, 20)}
    assert set(got) == set(truth) and all(len(g) == 10 for g in got.values())
    assert np.mean([len(truth[q] & got[q]) / 10 for q in truth]) >= 0.9


ODD_TEXTS = ["", " ", "  a", "a  b \n c ", "it's 'S ''", "x<|endoftext|> y", "a  <|endoftext|>", "\x1c \x85 \xa0é", "\0a \0b", "a \ue000 b  c", "a  b \n.", "😀 12,5. a,", "ab" * 9000]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(byte_pairs.default_tokenizer())


def test_token_ids_equal_the_library_and_decode_back(tokenizer):
    rng = random.Random(2)
    bits = ["a", "b", " ", " ", "\n", "'s", "é", "1", ",", ".", "\t", "<|endoftext|>", "　"]
    cases = ODD_TEXTS + ["".join(rng.choices(bits, k=rng.randint(1, 25))) for _ in range(2000)]
    contents = open(byte_pairs.default_tokenizer(), encoding="utf-8").read()
    own = byte_pairs.BytePairTokenizer(contents)
    expected = [e.ids for e in tokenizer.encode_batch(cases, add_special_tokens=False)]
    assert [ids.tolist() for ids in own.encode(cases)] == expected
    assert [ids.tolist() for ids in token_files._library_encoder(contents).encode(cases)] == expected
    assert [own.decode(np.array(ids, int)) for ids in expected] == cases


def test_encoded_documents_keep_their_columns(documents, nothing):
    encoded = byte_pairs.encode_documents(documents)
    assert encoded.columns == ["doc_id", "text", "source", "ids"] and encoded.count() == documents.count()
    assert byte_pairs.encode_documents(nothing).count() == 0


def test_token_files_read_back_in_order(spark, tmp_path, tokenizer):
    rows = [(i * 3, t, None) for i, t in enumerate([*ODD_TEXTS, None])]
    folder = str(tmp_path / "tokens")
    files = token_files.write_token_files(spark.createDataFrame(rows, DOCUMENT).repartition(4), folder)
    start = 0
    for row, (doc_id, text, _) in zip(token_files.read_token_files(files, folder).orderBy("doc_id").collect(), rows, strict=True):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, n)
        start += n
    name = next(n for n in os.listdir(folder) if n.endswith(".zst") and n[0] != ".")
    with open(os.path.join(folder, name), "rb") as stream:
        file = token_files.TokenFile(stream)
        assert [file.document(i).tolist() for i in range(len(file.directory))] == [d.tolist() for d in file.documents()]


def test_mix_follows_targets(documents, nothing):
    mixed = mixing.mix_sources(documents).toPandas()
    assert len(mixed) == documents.count() and mixed.copies.max() <= 2
    assert abs(mixed.groupby("source", dropna=False).target.first().sum() - 1.5 * mixed["size"].sum()) < 1e-6
    assert (mixed.target <= 2 * mixed.source_size + 1e-9).all()
    again = mixing.mix_sources(documents.repartition(5)).toPandas()
    assert dict(zip(mixed.doc_id, mixed.copies)) == dict(zip(again.doc_id, again.copies))
    assert mixing.mixed_documents(documents).count() == mixed.copies.sum()
    assert mixing.mixed_documents(nothing).count() == 0


def test_personal_data_patterns():
    found = personal_data.personal_spans("é a.b@x.co.uk, 1.2.3.4 1.2.3.999, 4111 1111 1111 1111 +1 (555) 010-9999 z@y")
    assert [(k, s) for k, s, _ in found] == [("email", 2), ("ip", 15), ("card", 34), ("phone", 54)]
    assert personal_data.personal_spans("0" * 5000 + ".1.2.3") == [("ip", 0, 5006)]
    rng = random.Random(3)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(3000):
        text = "".join(rng.choices("ab.@-é ", k=20))
        assert [s[1:] for s in personal_data.personal_spans(text)] == [m.span() for m in email.finditer(text)]


def test_revealing_words_are_found_and_texts_sanitised(spark):
    rng = random.Random(4)
    rows = [(i, f"{sentence(rng, 9)} Zorblat {sentence(rng, 1)} zb@mail.example {sentence(rng, 9)}", "x") for i in range(30)]
    rows += [(100 + i, sentence(rng, 30), "x") for i in range(300)] + [(900, None, "x"), (901, "", "x")]
    table = spark.createDataFrame(rows, DOCUMENT)
    clean = {r.doc_id: r.text for r in personal_data.sanitise_documents(table).collect()}
    assert len(clean) == len(rows) and clean[900] is None and clean[901] == ""
    assert all("Zorblat" not in clean[i] and "[EMAIL]" in clean[i] for i in range(30))
    assert all(clean[i] == text for i, text, _ in rows[30:])


def test_names_are_found_beside_and_far_from_rare_addresses(spark):
    rng = random.Random(8)  # all people and addresses are made up for the test
    rows = []
    for i in range(12):  # twice each: a full name right before the address
        rows += [f"{sentence(rng, 20)} Jane{i}q Doe{i}q j{i}@mail.example {sentence(rng, 20)}" for _ in range(2)]
    rows.append(f"{sentence(rng, 20)} Solo Onceseen once@mail.example {sentence(rng, 20)}")
    rows += [f"Farhead {sentence(rng, 60)} far@mail.example" for _ in range(3)] + [f"{sentence(rng, 20)} Farhead"]
    copied = f"Unrelated {sentence(rng, 80)} copy@mail.example"
    rows += [copied, copied + " end"] + [sentence(rng, 40) for _ in range(400)]
    table = spark.createDataFrame([(i, text, "x") for i, text in enumerate(rows)], DOCUMENT)
    clean = [r.text for r in personal_data.sanitise_documents(table).orderBy("doc_id").collect()]
    assert not re.search("Jane|Doe|Solo|Onceseen|Farhead|@", " ".join(clean))
    assert all("Unrelated" in text for text in clean[29:31]) and clean[31:] == rows[31:]


@pytest.mark.parametrize("scan", ["near_duplicates", "personal_data"])
def test_reading_long_batches_takes_little_memory(scan):
    text = sentence(random.Random(8), 5000) + " jane@mail.example"
    columns = {"doc_id": pa.array(range(200)), "text": pa.array([text] * 200), "text_key": pa.array(range(200))}
    batch = pa.RecordBatch.from_pydict(columns)
    if scan == "near_duplicates":
        read = near_duplicates._signatures(iter([batch]))
    else:
        span, entity = T.ArrayType(personal_data.SPAN), T.ArrayType(personal_data._ENTITY)
        schema = T.StructType().add("doc_id", "long").add("text_key", "long").add("spans", span)
        schema = schema.add("entities", entity).add("words", T.ArrayType(T.LongType()))
        read = personal_data._scan(iter([batch]), personal_data._arrow_schema(schema))
    tracemalloc.start()
    rows = sum(len(found) for found in read)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 200 and most < 40e6


def test_later_parts_repeat_the_opening_system_turn(spark):
    # made-up turns
    rows = [(1, 0, "system", "be kind"), (1, 1, "cy", "early"), (1, 5000, "cy", "late")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    late = chat.rotate_perspectives(table).where("part = 4").first()
    assert late.text.startswith("<|im_start|>system\nbe kind<|im_end|>\n<|im_start|>assistant\nlate")
    assert [late.text[s.start : s.end] for s in late.trained] == ["late<|im_end|>"]


def test_every_speaker_gets_a_rendering(spark):
    rows = [(1, 0, "system", "be kind"), (1, 2, "bo", None), (1, 1, "ann", "hi <|im_end|>"), (1, 3, "ann", "é!"), (2, 0, None, "x"), (3, 5000, "cy", "late"), (3, 1, "cy", "early")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.speaker, r.part): r for r in chat.rotate_perspectives(table).collect()}
    assert set(got) == {(1, "ann", 0), (1, "bo", 0), (3, "cy", 0), (3, "cy", 4)}
    ann = got[1, "ann", 0]
    assert [ann.text[s.start : s.end] for s in ann.trained] == ["hi <| im_end |><|im_end|>", "é!<|im_end|>"]
    assert "<|im_start|>user name=bo\n<|im_end|>" in ann.text and ann.text.startswith("<|im_start|>system\nbe kind")
    assert [got[1, "bo", 0].text[s.start : s.end] for s in got[1, "bo", 0].trained] == ["<|im_end|>"]
