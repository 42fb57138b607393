"""Text operators against brute force, on small rows made up for the tests, odd ones included."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import (chat_examples, components, context_mixing, multiset_hash, outliers, page_text, piece_encoding,
                           repeats, simhash, source_mix, toxicity)

LONG = "one two three four five six seven eight nine ten eleven twelve thirteen "
TEXTS = [None, "", " ", "a", "Ünï  cödé ▁ x\n\ty", LONG * 3, LONG * 3, LONG + "other words", "word " * 3000, "x" * 20_000, "🙂 \x00 �"]
SCHEMA = "doc_id long, text string, lang string, source string, row string, size long, id string"


@pytest.fixture(scope="module")
def docs(spark):
    """Empty, very long and repeated texts, NULL in every column, and columns whose names operators use too."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, "row", 1, None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (3, "a", "en", None, None, None, "id")], SCHEMA)


@pytest.fixture(scope="module")
def model():
    return piece_encoding.default_model()


def test_pieces_equal_the_library_and_spans_tile_the_text(docs, model):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = piece_encoding.decode_pieces(piece_encoding.encode_pieces(docs, "text", model), "piece_ids", model).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        text = r["text"] or ""
        assert r["piece_ids"] == library.encode(text) and r["decoded"] == library.decode(library.encode(text))
        assert not text or (r["piece_starts"][0], r["piece_ends"][-1]) == (0, len(text.encode()))
        assert r["piece_starts"][1:] == r["piece_ends"][:-1]


def test_character_map_normalises_like_the_library(model):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    with open(model, "rb") as f:
        proto = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    rules = sentencepiece_model_pb2.ModelProto.FromString(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    proto.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = True
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    encoder = piece_encoding.PieceEncoder(proto.SerializeToString())
    texts = ["  ﬁne １２ Ⅳ  café ", "ｈello　world", "", "㍿ ok"]
    ids, starts, ends = (a.to_pylist() for a in encoder.encode(texts))
    assert ids == library.encode(texts)
    assert texts[0].encode()[starts[0][0]:ends[0][0]].decode().strip().startswith("ﬁ")


def test_chat_examples_read_back(spark):
    turns = [(1, 0, "user", "<turn assistant>&lt; </turn>\n hi"), (1, 1, "assistant", "a&b"), (1, 2, "assistant", None), (1, 3, "us>er", "open"),
             (2, None, None, None), (2, None, None, None), (3, 0, "assistant", "\\ only")]
    examples = chat_examples.reply_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    found = {(r["conv_id"], r["example"]): r["text"][r["loss_start"]:r["loss_end"]] for r in examples.collect()}
    assert found == {(1, 1): "a&amp;b", (1, 2): "", (1, 3): "", (2, 1): "", (3, 0): "\\ only"}
    back = {r["conv_id"]: r for r in chat_examples.read_back(examples).collect()}
    sha = lambda text: __import__("hashlib").sha256(text.encode()).hexdigest()
    assert [back[i]["n_turns"] for i in (1, 2, 3)] == [4, 2, 1]
    assert back[1]["turns_sha256"] == sha("".join(f"{r or ''}\n{t or ''}\n" for i, _, r, t in turns if i == 1))
    assert back[1]["loss_sha256"] == sha("a&b") and back[1]["loss_chars"] == 3


def test_statistics_equal_brute_force(docs):
    for r in outliers.add_statistics(docs).collect():
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (r["stats"]["words"], r["stats"]["word_chars"], r["stats"]["repeat_words"]) == (len(words), sum(map(len, words)), len(covered))


def test_outliers_go_and_the_core_stays(spark):
    prose = [(i, " ".join(f"word{(i * 7 + k * k) % 97}" for k in range(60)), "en", "a") for i in range(200)]
    odd = [(1000 + i, " ".join(f"w{k}{i}###" for k in range(60)), "en", "a") for i in range(10)]
    rows = outliers.judge_documents(outliers.add_statistics(spark.createDataFrame(prose + odd, "doc_id long, text string, lang string, source string"))).collect()
    assert {r["doc_id"] for r in rows if not r["kept"]} == {i for i, *_ in odd}


def test_table_debris_goes_and_a_few_symbols_stay(spark):
    prose = [(i, " ".join(f"word{(i * 7 + k * k) % 97}" for k in range(60)), "en", "a") for i in range(200)]
    debris = [(1000 + i, " | ".join(" ".join(f"word{(i + k * k) % 97}" for k in range(j, j + 2)) for j in range(20)), "en", "a") for i in range(5)]
    priced = [(2000 + i, prose[i][1] + " for $ 5 & more", "en", "a") for i in range(5)]
    rows = outliers.judge_documents(outliers.add_statistics(spark.createDataFrame(prose + debris + priced, "doc_id long, text string, lang string, source string"))).collect()
    assert {r["doc_id"] for r in rows if not r["kept"]} == {i for i, *_ in debris}


def test_near_groups_equal_brute_force(spark, docs):
    near = [(100 + i, LONG * 20 + f"tail{i}", None, None, None, None, None) for i in range(30)]
    rows = simhash.near_groups(docs.dropDuplicates(["doc_id"]).union(spark.createDataFrame(near, SCHEMA))).collect()
    prints = {r["doc_id"]: r["simhash"] % 2**64 for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {r["doc_id"]: r["component_id"] for r in rows} == group


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 90), (5, 5)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 91: 90}


def test_sources_come_near_their_targets(spark):
    rows = [(i, None if i % 5 == 0 else f"s{i % 5}", i % 7) for i in range(3000)]
    mixed = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    for source in {r["source"] for r in mixed}:
        own = [r for r in mixed if r["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 6 and max(r["copies"] for r in own) <= 2
    assert sum({r["source"]: r["target"] for r in mixed}.values()) == pytest.approx(1.5 * sum(i % 7 for i in range(3000)))


def test_page_text_without_furniture():
    page = ("<html><header>Site</header><div class='ad banner'>Buy</div><nav>menu</nav><article><h1>A &amp; b</h1><p>One  <b>t</b>wo<br>three"
            "<form>mail</form><script>x<1</script><p>end</article><footer>f</footer>")
    assert page_text.main_text(page, page_text.part_scores({})) == "A & b One two three end"
    assert page_text.main_text("", page_text.part_scores({})) == page_text.main_text("<<p", page_text.part_scores({})).strip("<") == ""


def test_furniture_inside_the_main_text_does_not_cut_it():
    links = "<nav><ul>" + "<li><a href='#x'>part</a></li>" * 12 + "</ul></nav>"
    page = f"<article><h1>Five words form this headline</h1>{links}<p>{'body ' * 50}</p>{links}<p>The end.</p></article>"
    assert page_text.main_text(page, page_text.part_scores({})) == "Five words form this headline " + "body " * 50 + "The end."


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'><article>{}</article></div>", "<div class='elementor-widget-container'><article>{}</article></div>",
    "<form id=aspnetForm><nav>menu</nav><article>{}</article></form>", "<main><div class='article-header'>{}</div></main>",
    "<article>{}</article><div id='comments'><article>I disagree</article></div>",
    "<div id='comments'><article>I disagree</article></div><div class='widget'><article>{}</article><p class='share'>Share</p></div>"])
def test_names_around_the_main_text_do_not_hide_it(page):
    text = "<h1>A headline</h1><p>" + "body " * 9 + "end.</p>"
    assert page_text.main_text(f"<html><body>{page.format(text)}</body></html>", page_text.part_scores({})) == "A headline " + "body " * 9 + "end."


def test_toxic_words_are_found_in_disguise(spark):
    texts = [(i, f"plain words number {i} " + ("you grumblefoot " if i % 4 == 0 else "and more"), int(i % 4 == 0)) for i in range(200)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    scores = toxicity.score_texts(spark.createDataFrame([("GRUMB1EF00T".replace("1", "l"),), ("plain words",), (None,)], "text string"), "text", lexicon).collect()
    assert [r["score"] >= 0.5 for r in scores] == [True, False, False]


def test_toxic_words_are_found_behind_punctuation():
    matcher = toxicity.Matcher(toxicity.Lexicon({" grumble": 5.0, " f*x": 5.0}, frozenset(), 1.0, 0.0))
    texts = ['"grumblefoot"', "(grumblefoot)", "you-grumblefoot", "#grumblefoot", "**grumblefoot**", "l’grumblefoot", "oh,grumblefoot", "«#grumblefoot»", "“f*x”"]
    assert [len(matcher.hits(toxicity.fold(t))) for t in texts] == [1] * len(texts)
    assert toxicity.fold("हिन्दी, b@d!") == " हिन्दी bad "


def test_exception_phrases_cancel_entries():
    lexicon = toxicity.Lexicon({" bad": 5.0}, frozenset([" badminton "]), 1.0, 0.0)
    matcher = toxicity.Matcher(lexicon)
    assert matcher.hits(toxicity.fold("play badminton")) == [] and len(matcher.hits(toxicity.fold("b@d badminton"))) == 1


def test_fingerprints_add_up_in_any_order(spark):
    rows = spark.createDataFrame([("a b.\nc d", "c d\na b.", "a b.", "c d"), (None, "", "x", "y")], "t string, u string, v string, w string")
    for c in "tuvw":
        rows = multiset_hash.add_fingerprint(rows, c, f"f{c}")
    both, without = multiset_hash.combine(F.col("fv"), F.col("fw")), multiset_hash.combine(F.col("ft"), F.col("fw"), -1)
    first, empty = rows.select((F.col("ft") == F.col("fu")).alias("order"), (both == F.col("ft")).alias("sum"), (without == F.col("fv")).alias("rest"),
                               multiset_hash.likeness(F.col("ft"), F.col("fu")).alias("near")).collect()
    assert tuple(first) == (True, True, True, 1.0) and empty["order"]


def test_repeats_equal_brute_force(docs):
    rows = repeats.remove_repeats(docs.dropDuplicates(["doc_id"])).orderBy("doc_id").collect()
    first: dict[bytes, int] = {}
    for r in rows:
        data = (TEXTS[r["doc_id"]] or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 49):
            if first.setdefault(data[p:p + 50], r["doc_id"]) < r["doc_id"]:
                gone[p:p + 50] = True
        assert bytes(r["kept"]) == bytes(b for b, g in zip(data, gone) if not g) and r["n_removed"] == gone.sum()


def test_maximal_repeats_have_all_occurrences():
    found = {(n, tuple(sorted(where))) for n, where in repeats.maximal_repeats([b"xabcdefz", b"yabcdefw", b"qabcdq"], 3)}
    assert found == {(6, ((0, 1), (1, 1))), (4, ((0, 1), (1, 1), (2, 1)))}


def test_language_model_learns_and_sums_to_one(spark, docs):
    rows = docs.withColumn("train", F.col("doc_id") != 7)
    scored = {(r["doc_id"], r["id"]): r for r in context_mixing.score_texts(rows).collect()}
    assert len(scored) == docs.count() and all(r["score"] <= 0 for r in scored.values())
    assert scored[7, None]["n_tokens"] == 16 and scored[7, None]["n_known"] == 14
    odds, mixer = _odds([b"aa ab b\n"] * 3), context_mixing.Mixer.fresh()
    firsts = [context_mixing.log_probabilities([bytes([b])], odds, mixer)[0] for b in range(256)]
    assert sum(10 ** x for x in firsts) == pytest.approx(1, abs=1e-4)


def _odds(texts):
    return context_mixing.log_odds(context_mixing.count_bits(texts, context_mixing.new_counts()))


def test_language_model_sees_word_order_and_every_occurrence(spark):
    rows = [(i, "red fox runs home", True) for i in range(30)] + [(50, "red fox runs home", False), (51, "home runs fox red", False)]
    score = {r["id"]: r["score"] for r in context_mixing.score_texts(spark.createDataFrame(rows, "id long, text string, train boolean")).collect()}
    assert score[50] > score[51] + 1
    often, once = (context_mixing.log_probabilities([b"fox\n"], _odds([b"fox\n"] * n + [b"cat\n"] * 5), context_mixing.Mixer.fresh()) for n in (50, 1))
    assert often > once


def test_no_training_text_vouches_for_itself(spark):
    # Made-up texts: eight random words each, five times over.
    rng = np.random.default_rng(8)
    word = lambda: "".join(map(chr, rng.integers(97, 123, 7)))
    rows = [(i, " ".join([word() for _ in range(8)] * 5), i % 4 > 0) for i in range(400)]
    scored = context_mixing.score_texts(spark.createDataFrame(rows, "id long, text string, train boolean")).toPandas()
    train, other = (scored[scored["id"] % 4 > 0]["score"].mean(), scored[scored["id"] % 4 == 0]["score"].mean())
    assert abs(train / other - 1) < 0.05


def test_every_letter_of_a_huge_word_counts(spark):
    # Made-up blobs: random letters, of which none can be foretold.
    blobs = ["".join(map(chr, np.random.default_rng(n).integers(97, 123, n))) for n in (2_000, 20_000)]
    rows = [(0, "some plain words", True)] + [(len(b), b, False) for b in blobs]
    score = {r["id"]: r["score"] for r in context_mixing.score_texts(spark.createDataFrame(rows, "id long, text string, train boolean")).collect()}
    assert score[2_000] < -2_000 and score[20_000] < 9 * score[2_000]


def test_contexts_do_not_depend_on_batches_or_on_texts_before():
    long = b" ".join(b"w%d" % (k * k % 977) for k in range(9000)) + b" " + b"x" * 40_000 + b" end of it\n"
    rows = lambda data: np.concatenate([c for _, c in context_mixing.contexts(np.frombuffer(data, np.uint8))], axis=1)
    assert (rows(b"some words before\n" + long)[:, 18:] == rows(long)).all()


def test_empty_tables(spark, model):
    none = spark.createDataFrame([], SCHEMA)
    assert piece_encoding.encode_pieces(none, "text", model).count() == 0
    assert outliers.judge_documents(outliers.add_statistics(none)).count() == 0
    assert simhash.near_groups(none).count() == repeats.remove_repeats(none).count() == source_mix.mix_sources(none).count() == 0
    assert context_mixing.score_texts(none.withColumn("train", F.lit(True))).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_texts(none, "text", toxicity.learn_lexicon(none, labels)).count() == 0
    assert page_text.extract_text(none, page_text.learn_scores(none, "text"), "text", "main").count() == 0
