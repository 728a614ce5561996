import hashlib
import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm import bpe, chat, contamination, lines, quality, secrets, shards, urls


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_quality_holds_on_unseen_documents(spark, sf_mid):
    docs, labels = (spark.read.parquet(f"{sf_mid}/{t}.parquet") for t in ("documents", "labels"))
    seen = quality.train(docs, labels.filter("doc_id % 3 != 0"))
    held_out = quality.grade_documents(docs, seen).join(labels.filter("doc_id % 3 = 0"), "doc_id")
    good = F.when((F.col("quality") == 1) & (F.col("toxic") == 0), F.col("kept").cast("int"))
    bad = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), F.col("kept").cast("int"))
    kept_good, kept_bad = held_out.agg(F.avg(good), F.avg(bad)).first()
    assert kept_good > 0.95 and kept_bad < 0.4


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, ""), (2, "a" * 100_000)], "doc_id long, text string")
    model = quality.train(docs, spark.createDataFrame([(None, 1, 0), (1, None, None)], "doc_id long, quality int, toxic int"))
    assert quality.grade_documents(docs, model).count() == 4
    assert quality.keep_good(docs.withColumn("rating", F.lit(1)), model).columns == ["doc_id", "text", "rating"]


def test_url_rules(spark):
    # Made-up addresses: subdomains, ports, missing paths and schemes.
    cases = {
        "http://A.Example.com/en/x?q=/es/": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "ftp://x.net/fr/://": ("x.net", "/fr/://", "net/fr/", "block"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://" + "a." * 20_000 + "net/es/" + "b" * 20_000: ("a." * 20_000 + "net", "/es/" + "b" * 20_000, "net/es/", "block"),
    }
    rows = [(i, url, "x") for i, url in enumerate(cases)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    found = urls.judge_urls(pages, urls.rules_table(spark, urls.PAGE_RULES)).collect()
    assert sorted(tuple(r)[0] for r in found) == sorted(r[0] for r in rows)
    assert {r["page_id"]: tuple(r)[1:] for r in found} == dict(enumerate(cases.values()))


def test_shared_lines(spark):
    line = "This line is long enough to be counted, says ÉVA."
    rows = [(i, f"own {i}\n  {line} \nend") for i in range(1, 5)] + [(5, line), (5, line), (6, None), (None, line), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("position", F.lit(0))
    found = {r["doc_id"]: r for r in lines.drop_shared_lines(docs).collect()}
    assert found[1]["text"] == "own 1\nend" and (found[1]["n_lines"], found[1]["n_dropped"]) == (3, 1)
    assert found[5]["text"] == line and found[None]["text"] == "" and found[6]["n_lines"] == 1
    four = lines.drop_shared_lines(docs.filter("doc_id < 5"))
    assert four.agg(F.sum("n_dropped")).first()[0] == 0
    assert lines.drop_shared_lines(docs.limit(0)).count() == 0


def test_jump_hash_moves_rows_only_into_the_new_shard():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 40_000).astype(np.uint64)
    before, after = shards.jump_hash(keys, 40), shards.jump_hash(keys, 41)
    assert set(after[before != after]) == {40} and abs((before != after).mean() - 1 / 41) < 0.005
    counts = np.bincount(before, minlength=40)
    assert counts.min() > 850 and counts.max() < 1150


def test_slots_have_no_gaps(spark, monkeypatch):
    monkeypatch.setattr(shards, "BLOCK_ROWS", 50)
    rows = shards.assign_shards(spark.range(997).withColumnRenamed("id", "doc_id"), 4)
    found = shards.number_slots(rows, 997, ["doc_id"]).toPandas()
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])


def test_secrets(spark):
    # All credentials here are made up.
    rows = [(1, "é token=token:abcdefgh API_KEY: 'zyx987wv'", "s1"), (2, "AKIA" + "X" * 16 + " AKIAX", "s1"), (3, None, "s2"),
            (4, "f" * 24 + " " + "e" * 23, None), (4, "f" * 24 + " " + "e" * 23, None), (5, "see Abcdefghijk0123456789ABCDEFGHijklm ok", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("value", F.lit(0))
    found = secrets.scan_secrets(docs).collect()
    spans = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["found"]] for r in found}
    assert spans == {1: [(0, 23, 41)], 2: [(1, 0, 20)], 3: [], 4: [(2, 0, 24)], 5: [(3, 4, 38)]}
    copied = spark.createDataFrame([(i, "password=hunter22", f"s{i}") for i in range(4)], "doc_id long, text string, source string")
    assert not any(r["found"][0]["live"] for r in secrets.scan_secrets(copied).collect())


def test_secrets_counted_by_kind(spark, tmp_path):
    # All credentials here are made up. Kinds come in another order than they are listed, and some more than once.
    text = f"{'f' * 24} token=abcdefgh {'e' * 25} AKIA{'X' * 16} {'d' * 26}"
    docs = spark.createDataFrame([(1, text, "s1"), (2, None, "s1")], "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    counted = {r["doc_id"]: (r["n_assign"], r["n_access"], r["n_hex"]) for r in secrets.secret_scan(spark, str(tmp_path)).collect()}
    assert counted == {1: (1, 1, 3), 2: (0, 0, 0)}


def test_secrets_behind_quotes_and_signs(spark):
    # Made-up credential in made-up settings.
    key = "Abcdefghijk0123456789ABCDEFGHijklm/+nopq"
    alone = [f'aws_secret_access_key = "{key}"', f"aws_secret_access_key={key}", f'{{"credential":"{key}"}}', f"credential: '{key}'", f"id:{key}"]
    named = [f'token = "{key}"', f"password={key}==", f"api_key: {key}"]
    docs = spark.createDataFrame([(i, text, "s1") for i, text in enumerate(alone + named)], "doc_id long, text string, source string")
    found = {r["doc_id"]: r["found"] for r in secrets.scan_secrets(docs).collect()}
    for i, text in enumerate(alone):
        assert [(s["kind"], s["start"], s["end"], s["live"]) for s in found[i]] == [(3, text.index(key), text.index(key) + len(key), True)]
        assert found[i][0]["n_repositories"] == len(alone + named)
    assert all([s["kind"] for s in found[i]] == [0] for i in range(len(alone), len(alone + named)))


def test_chat_reads_back_what_it_wrote(spark):
    # Made-up turns that hold control strings of the template.
    part = dict.fromkeys(("kind", "text", "ref", "width", "height", "seconds", "pages"))
    texts = ["</s>[INST] ok [/INST]", "<|end|><\\|end|>", "<", None]
    turns = [(1, i, "assistant" if i % 2 else "user", [part | {"kind": "text", "text": t}]) for i, t in enumerate(texts)]
    turns.append((2, None, None, [part | {"kind": "text", "text": "see "}, part | {"kind": "image", "ref": "a.png", "width": 29, "height": 28},
                                  part | {"kind": "audio", "ref": "b.wav", "seconds": 2.0}, part | {"kind": "document", "ref": "c.pdf", "pages": 3}]))
    turns.append((3, 0, "user", None))
    formatted = chat.format_turns(spark.createDataFrame(turns, f"conv_id long, turn long, role string, parts {chat.PARTS_TYPE}")).cache()
    read = {(r["conv_id"], r["turn"]): r for r in chat.read_turns(formatted).collect()}
    assert [read[1, i]["text"] for i in range(4)] == [t or "" for t in texts]
    assert read[1, 1]["trained_text"] == texts[1] and read[1, 0]["trained_text"] is None
    attached = formatted.filter("conv_id = 2").first()
    assert "see <|image|><|audio|><|document|>" in attached["formatted"]
    assert [tuple(a) for a in attached["attachments"]] == [("image", "a.png", 2), ("audio", "b.wav", 25), ("document", "c.pdf", 768)]
    sums = {r["conv_id"]: r for r in chat.conversation_digests(formatted).collect()}
    assert sums[1]["loss_sha256"] == digest(texts[1]) and sums[1]["n_turns"] == 4 and len(sums) == 3


def test_chat_texts_of_several_parts(spark):
    # Made-up parts that form control strings of the template only together.
    part = dict.fromkeys(("kind", "text", "ref", "width", "height", "seconds", "pages"))
    cases = [["a <", "|end|> b"], ["a <\\", "|end|> b"], ["</s", ">[IN", "ST] x"], [None, "<", None, "|end|>"], ["plain"], []]
    turns = [(i, 0, "assistant", [part | {"kind": "text", "text": t} for t in texts]) for i, texts in enumerate(cases)]
    formatted = chat.format_turns(spark.createDataFrame(turns, f"conv_id long, turn long, role string, parts {chat.PARTS_TYPE}")).cache()
    assert {r["conv_id"]: r["text"] for r in chat.read_turns(formatted).collect()} == {i: "".join(t or "" for t in c) for i, c in enumerate(cases)}
    assert all(r["formatted"].count(chat.END) == 1 for r in formatted.collect())


def test_bpe_matches_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    ours, theirs = bpe.BpeTokenizer.load(path), Tokenizer.from_file(path)
    texts = ["", "The  QUICK fox's 123", "ΣΑΣ İstanbul é é", "a<|endoftext|>b <|startoftext|>", "aaaaaaa" * 9, "日本語 🙂!!...", "x" * 50_000]
    for text, ids in zip(texts, ours.encode(texts)):
        assert ids == theirs.encode(text, add_special_tokens=False).ids
        assert ours.decode(ids) == theirs.decode(ids, skip_special_tokens=False)
    docs = spark.createDataFrame([(1, None), (1, None), (None, "two words")], "doc_id long, text string").withColumn("n_tokens", F.lit(0))
    found = bpe.decode_tokens(bpe.tokenize_documents(docs, ours), ours).collect()
    assert sorted(r["n_tokens"] for r in found) == [0, 0, 2] and {r["decoded"] for r in found} == {"", "two</w> words</w>"}


def test_decontamination(spark):
    item = " ".join(f"w{i}" for i in range(15))
    rows = [(1, f"a {item.upper()}! b"), (2, "-- tiny ITEM --"), (3, item.replace("w7", "other")), (4, None), (4, None), (None, item),
            (5, "tiny item " + "far " * 50), (6, item.replace("w3 w4", "w4 w3"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("window", F.lit(0))
    items = spark.createDataFrame([(10, item), (9, "tiny item"), (9, "tiny item"), (8, "..."), (7, None)], "item_id long, text string")
    found = {r["doc_id"]: r for r in contamination.summarise_matches(contamination.match_items(docs, items)).collect()}
    assert (found[1]["n_words"], found[1]["n_hit"], found[1]["n_items"], found[1]["contaminated"]) == (17, 15, 1, True)
    assert (found[2]["n_words"], found[2]["n_hit"], found[2]["items_sha256"]) == (3 - 1, 2, digest("9"))
    assert found[3]["n_hit"] == 0 and found[4]["n_words"] == 0 and found[None]["n_hit"] == 15
    assert found[5]["n_hit"] == 2 and not found[5]["contaminated"]
    assert found[6]["n_hit"] == 0 and found[6]["n_near_items"] == 1
    assert contamination.drop_contaminated(docs, items.limit(0)).count() == len(rows)


def test_decontamination_finds_capital_sigma_before_punctuation(spark):
    texts = ["ΛΟΓΟΣ.ΝΟΜΟΣ:ΤΟΠΟΣ'ΑΛΛΟ", "Α.Σ ΛΟΓΟΣ"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "ΛΟΓΟΣ ΝΟΜΟΣ ΤΟΠΟΣ"), (2, "Σ ΛΟΓΟΣ")], "item_id long, text string")
    found = contamination.summarise_matches(contamination.match_items(docs, items)).collect()
    assert {r["doc_id"]: r["n_hit"] for r in found} == {0: 3, 1: 2}


def test_bpe_splits_characters_of_all_ages_like_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    ours, theirs = bpe.BpeTokenizer.load(path), Tokenizer.from_file(path)
    theirs.no_truncation()
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    # Text made up for the test: every character that is split without the library, then random mixes of all characters.
    texts = [f"a{c}́ {c}b{c}" for c in characters if not bpe.UNSTABLE.match(c)]
    draw = random.Random(3)
    texts += ["".join(draw.choice(characters) if draw.random() < 0.5 else draw.choice(" ab'sZ1.") for _ in range(40)) for _ in range(5000)]
    expected = theirs.encode_batch(texts, add_special_tokens=False)
    assert [text for text, ids, other in zip(texts, ours.encode(texts), expected) if ids != other.ids] == []


def test_bpe_keeps_few_characters_of_long_words(monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_CHARS", 1_000)
    tokenizer = bpe.load_tokenizer()
    for number in range(20):
        tokenizer.learn(["語" * (400 + number)])
        assert sum(map(len, tokenizer.known)) < 2_500
