"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_point_length(c) -> Column:
    """Number of Unicode code points (not bytes, not grapheme clusters); NULL stays NULL."""
    return F.length(_col(c))


def millions_label(n) -> Column:
    """Label a count with its whole millions: 2500000 becomes '2M (2500000)'."""
    n = _col(n).cast("bigint")
    return F.concat(
        F.floor(n / F.lit(1_000_000)).cast("bigint").cast("string"),
        F.lit("M ("),
        n.cast("string"),
        F.lit(")"),
    )


def pieces(c) -> Column:
    """Split at every U+0020 space, keeping empty pieces."""
    return F.split(_col(c), " ", -1)


def translation_failures(text="TEXT", translation="ENG_TEXT") -> dict[str, Column]:
    """What can be wrong with a translation, each as a condition that is never NULL.

    ``missing``: none for a text; ``empty`` or ``unchanged``: of a text that is not empty;
    ``repeated``: one word eight times or more and nothing else.
    """
    text, translation = _col(text), _col(translation)
    words = pieces(translation)
    first = F.element_at(words, 1)
    found = {
        "missing": text.isNotNull() & translation.isNull(),
        "empty": (text != "") & (translation == ""),
        "unchanged": (text != "") & (translation == text),
        "repeated": (F.size(words) >= 8) & (first != "") & F.forall(words, lambda word: word == first),
    }
    return {kind: F.coalesce(condition, F.lit(False)) for kind, condition in found.items()}
