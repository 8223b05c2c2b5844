"""Word segmentation that disambiguates overlapping lexicon matches and keeps quantities as single tokens.

Forward maximum matching can leave characters unmatched: with the words AB, ABC and CD, the text ABCD
becomes ABC and an unmatched D. This tokenizer finds the globally optimal segmentation, here AB and CD.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_prepend,
    col,
    collect_list,
    concat_ws,
    element_at,
    lit,
    log,
    posexplode,
    regexp_count,
    regexp_extract_all,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    translate,
    zip_with,
)

from tillhouse.functions.documents import with_column_evaluated_once
from tillhouse.operators.relational import union_all
from tillhouse.operators.words import (
    HAN_RANGE,
    find_matches,
    format_token,
    split_tokens,
    concat_adjacent_matches,
)

# Han numerals, and the units and measure words that follow a number in product searches, longest first.
NUMERALS = "零一二两三四五六七八九十百千万亿"
UNITS = (
    *("平方米", "毫安时"),
    *("公斤", "千克", "毫克", "毫升", "毫米", "厘米", "公分", "英寸", "毫安", "小时"),
    *"斤克吨升米寸尺瓦匹度码号元角岁年月天个件只双对套条张本台部支把块片粒包袋盒箱瓶罐桶卷",
)

# Latin tokens may contain connecting punctuation, as in usb-c, 1.5m, 1,000 or an email address.
_LATIN_PATTERN = (
    r"[a-z0-9]++(?:(?:[-._@&]|(?<=[0-9]),(?=[0-9]))[a-z0-9]++)*+(?:[+#]++(?![a-z0-9]))?"
)
_ATOM_PATTERN = f"{_LATIN_PATTERN}|[{HAN_RANGE}]|[^a-z0-9{HAN_RANGE}]+"
_UNIT_PATTERN = "|".join(UNITS)
_QUANTITY_PATTERN = f"[0-9]++(?:[.,][0-9]++)*+(?:{_UNIT_PATTERN})|(?<![{NUMERALS}])[{NUMERALS}]++(?:{_UNIT_PATTERN})?"

_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_FULL_WIDTH = "".join(chr(ord(character) + 0xFEE0) for character in _ASCII)


def cut_smartly(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Tokenize each text using its optimal segmentation. Implements :data:`~tillhouse.operators.words.Tokenizer`.

    Segmentations are ranked by fewest characters outside lexicon words and quantities, then fewest tokens,
    then most even token lengths, then longer tokens last. Full-width letters and digits are normalized to
    ASCII, and the text is lowercased.
    """
    texts = texts.withColumn(
        "text", translate("text", _FULL_WIDTH + _ASCII, 2 * _ASCII.lower())
    )
    atoms = with_column_evaluated_once(
        texts, "atoms", regexp_extract_all("text", lit(_ATOM_PATTERN), 0)
    )
    matches = union_all(find_matches(atoms, lexicon), _match_quantities(texts))
    candidates = (
        matches.repartition("text_id")
        .groupBy("text_id", "start")
        .agg(
            collect_list(
                struct("start", "size", "known", format_token().alias("shown"))
            ).alias("matches")
        )
        .groupBy("text_id")
        .agg(
            sort_array(collect_list("matches")).alias("choices"),
            F.max(array_max("matches.size")).alias("longest"),
        )
    )
    best_matches = zip_with(
        "choices",
        _best_match_lengths(col("choices"), col("longest")),
        lambda position_matches, size: F.filter(
            position_matches, lambda match: match["size"] == size
        )[0],
    )
    return candidates.select(
        "text_id", split_tokens(concat_adjacent_matches(best_matches)).alias("words")
    )


def _match_quantities(texts: DataFrame) -> DataFrame:
    """Match numbers followed by a unit. Han numbers match from their first numeral, and their unit is optional."""
    # One element per atom: the quantity that starts there, or ''.
    quantities = regexp_extract_all(
        "text", lit(f"(?=({_QUANTITY_PATTERN}|))(?:{_ATOM_PATTERN})"), 1
    )
    matches = texts.select(
        "text_id", posexplode(quantities).alias("start", "word")
    ).filter(col("word") != "")
    return matches.withColumns(
        {"size": regexp_count("word", lit(_ATOM_PATTERN)), "known": lit(True)}
    )


def _best_match_lengths(candidates: Column, max_match_length: Column) -> Column:
    """Return the length of the first match in the optimal segmentation of each suffix of a text.

    ``candidates`` holds the matches that start at each position. Uses right-to-left dynamic programming and
    keeps optimal costs for only the next ``max_match_length`` positions, since no match extends further.
    """
    state_schema = "struct<costs:array<struct<strays:int,words:int,unevenness:bigint,size:int>>,sizes:string>"
    initial_state = struct(array(struct(*[lit(0)] * 4)), lit(None)).cast(state_schema)

    def update_state(state: Column, matches: Column) -> Column:
        def compute_cost(match: Column) -> Column:
            suffix_cost = element_at(state["costs"], match["size"])
            return struct(
                (suffix_cost["strays"] + (~match["known"]).cast("int")).alias("strays"),
                (suffix_cost["words"] + 1).alias("words"),
                (
                    suffix_cost["unevenness"]
                    - (log(match["size"]) * 1e9).cast("bigint")
                ).alias("unevenness"),
                match["size"].alias("size"),
            )

        min_cost = array_min(transform(matches, compute_cost))
        return struct(
            F.slice(array_prepend(state["costs"], min_cost), 1, max_match_length).alias(
                "costs"
            ),
            concat_ws(",", min_cost["size"].cast("string"), state["sizes"]).alias(
                "sizes"
            ),
        )

    return split(
        aggregate(reverse(candidates), initial_state, update_state)["sizes"], ","
    ).cast("array<int>")
