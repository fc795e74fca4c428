"""Survey cycle labels.

Cycles are two-year waves. Urine codebooks spell them ``YY-YY`` (``99-00``,
``15-16``), blood codebooks and readings ``YYYY-YYYY``. Text order is wrong
(``99-00`` is the earliest wave), so every comparison goes through the
integer start year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Last start year each medium's analysis uses; later cycles rank below all
# others when picking the latest cycle (urine stops at 2015-2016, blood at
# 2017-2018).
LAST_USABLE_YEAR = {"Urine": 2015, "Blood": 2017}

# The first survey wave; a two-digit label "99" means 1999, any other 20YY.
FIRST_WAVE_YEAR = 1999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def start_year(label: Column | str) -> Column:
    """First year of a cycle label, or null for labels in neither spelling."""
    label = _col(label)
    short = F.regexp_extract(label, r"^(\d{2})-\d{2}$", 1)
    long_ = F.regexp_extract(label, r"^(\d{4})-\d{4}$", 1)
    return (
        F.when(long_ != "", long_.cast("int"))
        .when(short == "99", F.lit(FIRST_WAVE_YEAR))
        .when(short != "", F.lit(2000) + short.cast("int"))
    )


def label4(year: Column | str) -> Column:
    """``YYYY-YYYY`` label of a start year; null for a null year."""
    year = _col(year)
    return F.concat(year.cast("string"), F.lit("-"), (year + 1).cast("string"))


def usable(media: Column | str, year: Column | str) -> Column:
    """True when a cycle can be picked as latest for its medium."""
    media, year = _col(media), _col(year)
    limit = F.when(media == "Urine", LAST_USABLE_YEAR["Urine"]).when(
        media == "Blood", LAST_USABLE_YEAR["Blood"])
    return F.coalesce(year.isNotNull() & (year <= limit), F.lit(False))


def rank_year(media: Column | str, year: Column | str) -> Column:
    """Ordering key for 'latest cycle': the start year when usable, else null.

    Sorting this descending with nulls last puts unknown and too-recent cycles
    below every usable one, and keeps them tied with each other.
    """
    return F.when(usable(media, year), _col(year))


def year_from_file_suffix(file_name: Column | str) -> Column:
    """Start year of a data file from its ``_B`` .. ``_J`` suffix."""
    letter = F.regexp_extract(_col(file_name), r"_([B-J])$", 1)
    return F.when(letter != "", F.lit(2001) + 2 * (F.ascii(letter) - F.ascii(F.lit("B"))))


def year_from_file_name(file_name: Column | str) -> Column:
    """Start year of a data file by its name. Files of the first wave have
    neither a letter after their name nor one before it; other letters than
    ``_B`` .. ``_J`` stand for no two-year wave and give null."""
    name = _col(file_name)
    return F.coalesce(year_from_file_suffix(name),
                      F.when(~name.rlike(r"^[A-Z]_|_[A-Z]$"), F.lit(FIRST_WAVE_YEAR)))
