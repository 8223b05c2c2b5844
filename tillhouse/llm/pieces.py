"""BPE pre-tokenization, with letter and digit classes pinned to Unicode 16.0.

Tokenizer libraries are built on that version, while the ``regex`` package tracks the latest Unicode release. Without
pinning, the same text would produce different token ids here than at serving time.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex

# Code points and ranges of the letters and digits assigned after Unicode 16.0.
_NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CHAR_CLASS = (
    "[" + "".join(regex.sub(r"\w+", r"\\x{\g<0>}", _NEWER_CODE_POINTS).split()) + "]"
)
_NONCHARACTER = "\uffff"


def split_pieces(texts: pa.Array, pattern: str) -> Iterator[list[str]]:
    """Yield the matches of ``pattern`` in each text, treating post-16.0 letters and digits as unassigned."""
    splitter = regex.compile(pattern)
    for text, has_newer in zip(
        texts.to_pylist(),
        pc.match_substring_regex(texts, _NEWER_CHAR_CLASS).to_pylist(),
    ):
        if has_newer:
            masked = pc.replace_substring_regex(
                text, _NEWER_CHAR_CLASS, _NONCHARACTER
            ).as_py()
            yield [
                text[match.start() : match.end()] for match in splitter.finditer(masked)
            ]
        else:
            yield splitter.findall(text, concurrent=False)
