"""Naming rules that tie a result variable to its flag and weight columns.

The survey names a result ``URX...`` (urine) or ``LBX...`` (blood) and its
below-detection-limit flag ``URD...LC`` / ``LBD...LC``; a few files break the
rule. Blood files carry one of three sample weights.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag columns that do not follow the URD + code + LC rule, by result variable.
FLAG_BY_VARIABLE = {
    "URXPHIP": "URDPHPLC",
    "URXTRP2": "URDTP2LC",
}

# Flag column used by every variable of a data file, by file.
FLAG_BY_FILE = {
    "ALD_H": "LBD7ALC",
}

# Flag prefix per medium.
FLAG_PREFIX = {"Urine": "URD", "Blood": "LBD"}

# Sample weight of blood data files, by file; every other blood file uses the
# default.
BLOOD_WEIGHT_BY_FILE = {
    "ALD_H": "WTALD2YR",
    "ETHOX_J": "WTSA2YR",
}
BLOOD_DEFAULT_WEIGHT = "WTSVOC2Y"

# Extension of survey transport file names in the weight map.
TRANSPORT_SUFFIX = ".XPT"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_variable(media: Column | str, file_name: Column | str,
                  variable: Column | str) -> Column:
    """Name of the below-limit flag column for a result variable."""
    media, file_name, variable = _col(media), _col(file_name), _col(variable)
    expr = None
    for file_, flag in FLAG_BY_FILE.items():
        cond = file_name == file_
        expr = F.when(cond, F.lit(flag)) if expr is None else expr.when(cond, F.lit(flag))
    for var, flag in FLAG_BY_VARIABLE.items():
        expr = expr.when(variable == var, F.lit(flag))
    prefix = F.when(media == "Urine", F.lit(FLAG_PREFIX["Urine"])).when(
        media == "Blood", F.lit(FLAG_PREFIX["Blood"]))
    return expr.otherwise(F.concat(prefix, F.substring(variable, 4, 1 << 20), F.lit("LC")))


def flag_name(file_name: str, variable: str) -> str | None:
    """:func:`flag_variable` for plain strings (medium taken from the
    ``URX``/``LBX`` prefix); None for names that are not result variables."""
    if variable[:3] == "URX":
        media = "Urine"
    elif variable[:3] == "LBX":
        media = "Blood"
    else:
        return None
    if file_name in FLAG_BY_FILE:
        return FLAG_BY_FILE[file_name]
    if variable in FLAG_BY_VARIABLE:
        return FLAG_BY_VARIABLE[variable]
    return FLAG_PREFIX[media] + variable[3:] + "LC"


def blood_weight_variable(file_name: Column | str) -> Column:
    """Sample weight column of a blood data file."""
    file_name = _col(file_name)
    expr = None
    for file_, weight in BLOOD_WEIGHT_BY_FILE.items():
        cond = file_name == file_
        expr = F.when(cond, F.lit(weight)) if expr is None else expr.when(cond, F.lit(weight))
    return expr.otherwise(F.lit(BLOOD_DEFAULT_WEIGHT))


def data_file_from_transport_name(file: Column | str) -> Column:
    """Upper-case a transport file name and strip a final literal ``.XPT``."""
    return F.regexp_replace(F.upper(_col(file)), r"\.XPT$", "")
