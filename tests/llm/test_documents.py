"""Operators on documents against brute force, exact round trips and held-out rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from llm.conftest import prose
from tidemark.llm.decontamination import find_passages, remove_passages
from tidemark.llm.language_id import predict
from tidemark.llm.language_id import train as train_languages
from tidemark.llm.language_model import blocks, score_documents
from tidemark.llm.line_duplicates import drop_repeated_lines, within_edits
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.private_data import base_spans, find_private_data
from tidemark.llm.toxicity import score
from tidemark.llm.toxicity import train as train_toxicity
from tidemark.llm.vector_duplicates import linked_vectors


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_near_duplicates_match_brute_force(odd_docs):
    docs = odd_docs.collect()
    sets = {}
    for r in docs:
        w = (r.text or "").lower().split()
        sets[r.doc_id] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = rows(near_duplicates(odd_docs))
    assert {k: r.component_id for k, r in found.items()} == label
    assert all(found[k].n_shingles == len(s) and found[k].kept == (label[k] == k) for k, s in sets.items())
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_passages_are_found_whole_and_cut(spark, odd_docs):
    text = odd_docs.where("doc_id = 2").first().text.split()
    items = spark.createDataFrame([(7, " ".join(text[10:25]).upper()), (8, "one"), (9, None), (10, "")], "item_id long, text string")
    found = rows(find_passages(odd_docs, items))
    assert [(s["first"], s["end"]) for s in found[2].spans] == [(10, 25)] and found[2]["items"] == [7]
    assert found[13]["items"] == [8] and found[12].n_words == 0 and not found[3].spans
    clean = rows(remove_passages(odd_docs, items))
    assert clean[2].text.split() == text[:10] + text[25:] and clean[3].text == found[3].text and clean[12].text is None


def test_edit_distance_agrees_with_levenshtein(spark):
    words = ["", "a", "ab", "ba", "abc", "acb", "abcd", "bcd", "aabb", "abab"]
    pairs = spark.createDataFrame([(a, b) for a in words for b in words], "a string, b string")
    letters = [F.when(F.col(c) == "", F.array().cast("array<string>")).otherwise(F.split(c, "")).alias(f"{c}s") for c in "ab"]
    for edits in (1, 2):
        near = pairs.where(F.abs(F.length("a") - F.length("b")) <= edits).select(F.levenshtein("a", "b").alias("d"), *letters)
        assert near.where((F.col("d") <= edits) != within_edits("as", "bs", edits)).isEmpty()


def test_repeated_lines_go_but_for_the_first(spark):
    line, other = prose(3, 12), prose(4, 12)
    data = [(1, f"{line}\nshort\n{other}"), (2, f"{line}\nshort"), (3, other[:-1] + "#"), (4, None), (5, ""), (6, f"{line}\n{line}")]
    clean = rows(drop_repeated_lines(spark.createDataFrame(data, "doc_id long, text string")))
    assert {k: r.text for k, r in clean.items()} == {1: data[0][1], 2: "short", 3: "", 4: None, 5: "", 6: ""}
    assert [clean[k].n_removed for k in range(1, 7)] == [0, 1, 1, 0, 0, 2]


def test_lines_that_differ_by_a_few_words_go(spark):
    def changed(line, *places):
        return " ".join("replacement" if k in places else w for k, w in enumerate(line.split(" ")))

    short, middle, long = prose(3, 10), prose(5, 30), prose(7, 60)
    chinese = "".join(chr(0x4E00 + 37 * k) for k in range(45))
    near = [changed(short, 4), changed(middle, 0, 29), changed(long, 5, 30, 55), "new " + short, middle.replace(" ", "", 1), short.replace(" ", "", 1), chinese[:20] + "一二" + chinese[22:]]
    far = [changed(short, 2, 7), changed(middle, 1, 11, 21), changed(long, 5, 20, 35, 50)]
    data = [(k, line) for k, line in enumerate([short, middle, long, chinese, *near])]
    clean = rows(drop_repeated_lines(spark.createDataFrame(data, "doc_id long, text string")))
    assert [clean[k].n_removed for k in range(len(data))] == [0] * 4 + [1] * len(near)
    data = [(k, line) for k, line in enumerate([short, middle, long, *far])]
    assert drop_repeated_lines(spark.createDataFrame(data, "doc_id long, text string")).where("n_removed > 0").isEmpty()


def test_packed_sequences_give_back_every_document(odd_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    exact = Tokenizer.from_file(path)
    pieces = pack_documents(odd_docs, path, length=256, segments=4).collect()
    for doc in odd_docs.collect():
        own = sorted((p for p in pieces if p.doc_id == doc.doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*exact.encode(doc.text or "", add_special_tokens=False).ids, 1]
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert len(own) <= 4 and sum(p.length for p in own) <= 256


def test_sequences_end_where_loss_bearing_tokens_run_out(odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = odd_docs.withColumn("answer", F.when(F.col("doc_id") != 3, 30))
    pieces = pack_documents(docs.coalesce(1), path, length=256, loss=64, loss_column="answer").collect()
    bearing, filled = {}, {}
    for p in pieces:
        prompt = p.doc_tokens - (p.doc_tokens if p.doc_id == 3 else min(30, p.doc_tokens))
        bearing[p.sequence_id] = bearing.get(p.sequence_id, 0) + max(0, p.start + p.length - max(p.start, prompt))
        filled[p.sequence_id] = filled.get(p.sequence_id, 0) + p.length
    assert max(bearing.values()) == 64 and max(filled.values()) == 256
    assert any(filled[k] < 256 for k, n in bearing.items() if n == 64)


def test_private_data_patterns(spark):
    # Made-up identifiers for the test.
    text = "Write to ann.b@mail.example.org, call +1 (555) 010-9999 or 10.0.0.256 10.0.0.25; 4111 1111 1111 1111"
    found = {kind: text[start:end] for kind, start, end in base_spans(text)}
    assert found == {"email": "ann.b@mail.example.org", "ip": "10.0.0.25", "card": "4111 1111 1111 1111", "phone": "+1 (555) 010-9999"}
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "@" * 50 + "a" * 50_000 + "@")], "doc_id long, text string")
    assert {k: len(r.base) for k, r in rows(find_private_data(docs)).items()} == {1: 4, 2: 0, 3: 0, 4: 0}


def test_private_data_in_other_shapes_is_learned(spark):
    # Made-up identifiers for the test.
    data = [(k, f"mail ann{k}@mail.example.org or call +1 555 010 {1000 + k} about order {7000000 + k}") for k in range(40)]
    data += [(100, "mail ann [at] mail.example.org now"), (101, "please call (555) 010 9999 today"), (102, "mail bob(at)example.org"), (103, "about order 555 010 9999")]
    found = rows(find_private_data(spark.createDataFrame(data, "doc_id long, text string")))
    more = {k: [(s.kind, data[40 + k - 100][1][s.start : s.end]) for s in found[k].more or []] for k in range(100, 104)}
    assert more == {100: [("email", "ann [at] mail.example.org")], 101: [("phone", "(555) 010 9999")], 102: [("email", "bob(at)example.org")], 103: []}
    assert not any(found[k].more for k in range(40))


def test_language_of_held_out_texts(spark):
    english, german = "the house and the garden with the winter light", "das haus und der garten mit dem licht im winter"
    docs = spark.createDataFrame([(1, english, "en"), (2, german, "de"), (3, None, "en"), (4, german, None)], "doc_id long, text string, lang string")
    new = spark.createDataFrame([(1, "THE WINTER HOUSE", "x"), (2, "der winter und das haus", "x"), (3, "12 %", "x"), (4, None, "x")], docs.schema)
    assert [r.lang_pred for r in predict(new, train_languages(docs)).orderBy("doc_id").collect()] == ["en", "de", "und", "und"]
    assert {r.lang_pred for r in predict(new, train_languages(docs.limit(0))).collect()} == {"und"}


def test_toxic_words_are_found_with_offsets(spark, odd_docs):
    # Made-up insult for the test.
    data = [(k, prose(2 * k, 30) + (" grumblefink " if k % 2 else " ") + prose(2 * k + 500, 9), k % 2) for k in range(120)]
    docs = spark.createDataFrame(data, "doc_id long, text string, toxic int")
    model = train_toxicity(docs, docs.select("doc_id", "toxic"))
    new = spark.createDataFrame([(1, "été " + prose(700, 20) + " Grumblefinks"), (2, prose(702, 20)), (3, None), (4, "")], "doc_id long, text string")
    found = rows(score(new, model))
    assert [found[k].predicted for k in range(1, 5)] == [1, 0, 0, 0]
    span, text = found[1].toxic_spans[0], new.where("doc_id = 1").first().text
    assert text[span.start : span.end] == "Grumblefinks"
    assert score(odd_docs, train_toxicity(docs.limit(0), docs.limit(0))).where("predicted = 1").isEmpty()


def test_language_model_counts_and_beats_unigrams(odd_docs):
    docs = odd_docs.withColumn("learn", F.col("doc_id") != 10)
    counts, texts = {}, {r.doc_id: [*(r.text or "").lower().split(), None] for r in docs.collect()}
    for k, words in texts.items():
        for w in words if k != 10 else []:
            counts[w] = counts.get(w, 0) + 1
    total, found = sum(counts.values()), rows(score_documents(docs))
    for k, words in texts.items():
        base = sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert abs(found[k].base_score - base) < 1e-6 * len(words) and found[k].train_tokens == total
        assert found[k].n_tokens == len(words) and found[k].n_known == sum(w in counts for w in words)
    assert found[10].score > found[10].base_score


def test_mixture_weights_do_not_depend_on_chunks(spark, monkeypatch):
    data = [(k, prose(k, 40) if k % 3 else f"{k} alone", k % 5 > 0) for k in range(60)]
    docs = spark.createDataFrame(data, "doc_id long, text string, learn boolean")
    whole = rows(score_documents(docs))
    monkeypatch.setattr("tidemark.llm.language_model.CHUNK_BYTES", 1000)
    parts = rows(score_documents(docs))
    assert all(abs(parts[k].score - whole[k].score) < 1e-6 for k in whole)


def test_arrays_of_the_language_model_grow_no_faster_than_the_corpus():
    (chunks, shards), (more_chunks, more_shards) = blocks(100 << 20), blocks(10_000 << 20)
    assert more_chunks * more_shards <= 100 * chunks * shards


def test_linked_vectors_match_brute_force(spark):
    random = np.random.default_rng(5)
    base = random.normal(size=(40, 16))
    x = np.concatenate([base, base[:20] + 0.1 * random.normal(size=(20, 16)), base[:3]])
    data = [(k, v) for k, v in enumerate(x.tolist())] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [])]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = rows(linked_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")), "vec_id")
    assert [found[k].n_links for k in range(len(x))] == links.tolist()
    assert all(found[k].n_links == 0 and found[k].kept for k in range(900, 905)) and found[40].component_id == 0
