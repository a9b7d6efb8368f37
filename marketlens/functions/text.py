"""Text normalisation for place names."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Split after every character that is not a letter, so each piece starts a word.
_AFTER_NON_LETTER = r"(?<=\P{L})"


def title_case(text: Column) -> Column:
    """Upper-case a letter that starts the text or follows a non-letter; lower-case the rest.

    ``'serra d'oeste'`` gives ``'Serra D'Oeste'`` and ``'mogi-mirim'`` gives
    ``'Mogi-Mirim'``. Spaces are kept; null stays null.
    """
    pieces = F.split(text, _AFTER_NON_LETTER)
    return F.array_join(F.transform(pieces, lambda piece: F.initcap(piece)), "")
