"""Card codecs over whole columns.

A card is 0-51: rank = card div 4 over ``23456789TJQKA``, suit = card mod 4 over
``shdc``. Other values (the hidden card -1, NULL) have no label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rank characters, lowest first, and suit characters, as dealt by the client.
RANKS = "23456789TJQKA"
SUITS = "shdc"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _label(card: Column) -> Column:
    rank = F.substring(F.lit(RANKS), (F.floor(card / 4) + 1).cast("int"), 1)
    suit = F.substring(F.lit(SUITS), (card % 4 + 1).cast("int"), 1)
    return F.when(card.between(0, 51), F.concat(rank, suit))


def card_labels(cards: Column | str) -> Column:
    """Label a card array (49 -> 'Ah'); unlabelled cards are left out, order kept.
    NULL stays NULL and [] stays []."""
    return F.filter(F.transform(_c(cards), _label), lambda s: s.isNotNull())


def hole_card_ranks(cards: Column | str) -> tuple[Column, Column, Column]:
    """(hi rank, lo rank, suited) of the first two cards; NULL unless both are 0-51."""
    arr = _c(cards)
    c1, c2 = F.get(arr, 0), F.get(arr, 1)
    ok = c1.between(0, 51) & c2.between(0, 51)
    r1, r2 = F.floor(c1 / 4), F.floor(c2 / 4)
    hi = F.when(ok, F.greatest(r1, r2))
    lo = F.when(ok, F.least(r1, r2))
    suited = F.when(ok, (c1 % 4) == (c2 % 4))
    return hi, lo, suited


def _rank_char(rank: Column) -> Column:
    return F.substring(F.lit(RANKS), (rank + 1).cast("int"), 1)


def starting_hand_notation(cards: Column | str) -> Column:
    """'77' for a pair, else high rank, low rank and 's' (suited) or 'o' ('AKs', '72o')."""
    hi, lo, suited = hole_card_ranks(cards)
    return (
        F.when(hi.isNull(), F.lit(None).cast("string"))
        .when(hi == lo, F.concat(_rank_char(hi), _rank_char(lo)))
        .otherwise(
            F.concat(_rank_char(hi), _rank_char(lo), F.when(suited, "s").otherwise("o"))
        )
    )


def starting_hand_type(cards: Column | str) -> Column:
    """POCKET_PAIR, SUITED_CONNECTOR, SUITED, CONNECTOR or OFFSUIT (ace-deuce is not connected)."""
    hi, lo, suited = hole_card_ranks(cards)
    connected = (hi - lo) == 1
    return (
        F.when(hi.isNull(), F.lit(None).cast("string"))
        .when(hi == lo, "POCKET_PAIR")
        .when(suited & connected, "SUITED_CONNECTOR")
        .when(suited, "SUITED")
        .when(connected, "CONNECTOR")
        .otherwise("OFFSUIT")
    )


def starting_hand_category(cards: Column | str) -> Column:
    """PREMIUM (low card jack or better), MEDIUM (eight or better) or SMALL,
    suffixed _PAIR or _CARDS."""
    hi, lo, _ = hole_card_ranks(cards)
    grade = F.when(lo >= 9, "PREMIUM").when(lo >= 6, "MEDIUM").otherwise("SMALL")
    kind = F.when(hi == lo, "_PAIR").otherwise("_CARDS")
    return F.when(hi.isNotNull(), F.concat(grade, kind))
