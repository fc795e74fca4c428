"""SAS transport reading from hand-written bytes."""

import os
import struct
import tempfile

import numpy as np

from biomonitor.functions import cycles


def _rec(text):
    return text.encode("ascii").ljust(80)


def _namestr(index, name, offset):
    return (struct.pack(">hhhh", 1, 0, 8, index) + name.encode().ljust(8) + b" " * 48 +
            b"\0" * 6 + b"  " + b" " * 8 + b"\0" * 4 + struct.pack(">i", offset) + b"\0" * 52)


# IBM System/370 doubles written out by hand:
# 100001 = 0x45186A10 00000000, 2 = 0x41200000 00000000, 0.5 = 0x40800000 00000000,
# -1.5 = 0xC1180000 00000000, 0 = all zero bytes, missing = '.' then zero bytes,
# 1 = 0x41100000 00000000, 100002 = 0x45186A20 00000000.
SEQN_1 = bytes.fromhex("45186A1000000000")
SEQN_2 = bytes.fromhex("45186A2000000000")
TWO = bytes.fromhex("4120000000000000")
HALF = bytes.fromhex("4080000000000000")
MINUS_1_5 = bytes.fromhex("C118000000000000")
ZERO = bytes(8)
MISSING = b"." + bytes(7)
ONE = bytes.fromhex("4110000000000000")


def _file(rows):
    head = [
        _rec("HEADER RECORD*******LIBRARY HEADER RECORD!!!!!!!" + "0" * 30),
        _rec("SAS     SAS     SASLIB  9.1"), _rec(""),
        _rec("HEADER RECORD*******MEMBER  HEADER RECORD!!!!!!!000000000000000001600000000140"),
        _rec("HEADER RECORD*******DSCRPTR HEADER RECORD!!!!!!!" + "0" * 30),
        _rec("SAS     UABC_D  SASDATA"), _rec(""),
        _rec("HEADER RECORD*******NAMESTR HEADER RECORD!!!!!!!0000000004" + "0" * 20),
    ]
    names = b"".join(_namestr(i + 1, n, 8 * i)
                     for i, n in enumerate(["SEQN", "URXABC", "URDABCLC", "WTSA2YR"]))
    names += b" " * (-len(names) % 80)
    obs = _rec("HEADER RECORD*******OBS     HEADER RECORD!!!!!!!" + "0" * 30)
    body = b"".join(rows)
    body += b" " * (-len(body) % 80)
    return b"".join(head) + names + obs + body


def test_cycle_of_file_names(spark):
    names = ["LAB06", "PHPYPA", "UM_D", "UM_L", "P_UM"]
    rows = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in rows.select(cycles.label4(cycles.year_from_file_name("name"))).collect()]
    assert got == ["1999-2000", "1999-2000", "2005-2006", None, None]
