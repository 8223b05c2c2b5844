"""Tests for word segmentation, using fixed examples and a brute-force reference."""

import random
from math import prod

import pytest
from pyspark.sql.functions import lit, posexplode

from tests.comparing import assert_same_rows
from tests.rows import make_input_df
from tillhouse.operators.smart_words import cut_smartly
from tillhouse.operators.words import (
    cut_longest_first,
    explode_words,
    register_split_words,
    extract_search_phrases,
)
from tillhouse.sources.inputs import read_inputs


@pytest.fixture
def cut(spark):
    def tokenize(tokenizer, texts, words):
        texts = list(texts)
        df = spark.range(1).select(posexplode(lit(texts)).alias("number", "text"))
        tokens_by_text = {text: [] for text in texts}
        lexicon = make_input_df(spark, "lexicon", [{"word": word} for word in words])
        for row in explode_words(df, lexicon, tokenizer).sort("pos").collect():
            tokens_by_text[texts[row.number]].append(row.word)
        return tokens_by_text

    return tokenize


def test_longest_first_uses_forward_maximum_matching(cut):
    expected = {
        "TV tv 4k": ["tv", "tv", "4k"],
        "红色手机壳": ["红色", "手机壳"],
        "手机壳子": ["手机壳", "子"],
        "手 机4K红色": ["手", "机", "4k", "红色"],
        "Élvé ＸＬ😀K": ["lv"],
        " ": [],
        "": [],
    }
    assert (
        cut(
            cut_longest_first,
            expected,
            ["红色", "手机", "手机壳", "壳子", "手 机", "4K红色"],
        )
        == expected
    )


@pytest.mark.parametrize("cutter", [cut_longest_first, cut_smartly])
def test_long_texts_and_words_are_segmented_without_truncation(cut, cutter):
    long_word = "长" * 300
    text = "手机4k" * 30_000 + long_word + "尾"
    assert cut(cutter, [text], ["手机", long_word]) == {
        text: ["手机", "4k"] * 30_000 + [long_word, "尾"]
    }


@pytest.mark.parametrize(
    "max_characters", [10, 1_000_000], ids=["as a join", "with the lexicon shipped"]
)
def test_sql_function_matches_dataframe_operator(spark, odd_dir, max_characters):
    views, lexicon = read_inputs(spark, odd_dir, "page_log", "lexicon")
    searches = extract_search_phrases(views).select("seq", "text")
    register_split_words(lexicon, max_characters=max_characters)
    sql_df = spark.sql(
        "SELECT seq, pos, word FROM {searches}, LATERAL split_words(text)",
        searches=searches,
    )
    assert_same_rows(sql_df, explode_words(searches, lexicon))


def test_smart_segmentation_resolves_overlaps_and_preserves_quantities(cut):
    expected = {
        "手机壳子": ["手机", "壳子"],
        "研究生命": ["研究", "生命"],
        "500毫升三十二个手机": ["500毫升", "三十二个", "手机"],
        "1.5米 USB-C ＸＬ c++ 1,000": ["1.5米", "usb-c", "xl", "c++", "1,000"],
        "5 米, tv.": ["5", "米", "tv"],
        "三星手机": ["三星", "手机"],
    }
    assert (
        cut(
            cut_smartly,
            expected,
            ["手机", "手机壳", "壳子", "研究", "研究生", "生命", "命", "三星"],
        )
        == expected
    )


def test_smart_segmentation_matches_brute_force_optimum(cut):
    rng = random.Random(1)
    words = {"".join(rng.choices("甲乙丙丁", k=rng.randint(1, 4))) for _ in range(25)}
    texts = {
        "".join(rng.choices("甲乙丙丁戊", k=rng.randint(1, 11))) for _ in range(150)
    }

    def list_segmentations(text):
        heads = [
            text[:size]
            for size in range(1, len(text) + 1)
            if size == 1 or text[:size] in words
        ]
        return (
            [
                [head, *rest]
                for head in heads
                for rest in list_segmentations(text[len(head) :])
            ]
            if text
            else [[]]
        )

    def cost(tokens):
        return (
            sum(word not in words for word in tokens),
            len(tokens),
            -prod(map(len, tokens)),
        )

    for text, tokens in cut(cut_smartly, texts, words).items():
        assert tokens in list_segmentations(text)
        assert cost(tokens) == min(map(cost, list_segmentations(text)))
