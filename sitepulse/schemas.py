"""Declared schemas of the source tables.

Ids are BIGINT, counters INT, report days DATE and entry / event times
TIMESTAMP_NTZ (local times without zone).  Sources are always read with these
schemas, never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S = T.LongType(), T.IntegerType(), T.StringType()
_D, _TS = T.DateType(), T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "vertical": _schema(("vid", _L), ("vname", _S), ("vcode", _S)),
    "business": _schema(("buid", _L), ("buname", _S), ("bucode", _S)),
    "site": _schema(
        ("siid", _L), ("vid", _L), ("buid", _L), ("siname", _S), ("sicode", _S), ("sistatus", _S)
    ),
    "dsragencysecstaff": _schema(
        ("dsrid", _L), ("siid", _L), ("vid", _L), ("buid", _L), ("dsrdate", _D),
        ("dsrparamsname", _S), ("available", _I), ("authorized", _I), ("approved", _I),
        ("deficiency", _I), ("createdon", _TS),
    ),
    "dsrsecstaffonroll": _schema(
        ("dsrid", _L), ("siid", _L), ("vid", _L), ("buid", _L), ("dsrdate", _D),
        ("dsrparamsname", _S), ("available", _I), ("required", _I), ("gap", _I),
        ("createdon", _TS),
    ),
    "dsrsecauto": _schema(
        ("dsrid", _L), ("siid", _L), ("vid", _L), ("buid", _L), ("dsrdate", _D),
        ("dsrparamsname", _S), ("available", _I), ("working", _I), ("notworking", _I),
        ("createdon", _TS),
    ),
    "dsrvisitormvmt": _schema(
        ("dsrid", _L), ("siid", _L), ("dsrdate", _D), ("dsrparamsname", _S),
        ("invisitor", _I), ("outvisitor", _I), ("createdon", _TS),
    ),
    "dsrkeyhighlights": _schema(
        ("seq", _L), ("siid", _L), ("dsrdate", _D), ("cctv", _S), ("acs", _S),
        ("toolboxsecurity", _S), ("toolboxsafety", _S), ("trainingonroll", _S),
        ("trainingoffroll", _S), ("securitymockdrills", _S), ("surpriseround", _S),
        ("remarks", _S), ("createdon", _TS),
    ),
    "dsrstatus": _schema(("dsrstatusid", _L), ("siid", _L), ("dsrdate", _D), ("dsrstatus", _S)),
    "incidents": _schema(
        ("incidentid", _L), ("siid", _L), ("occurdate", _TS), ("reporttypeid", _I), ("statusid", _I)
    ),
    "intelligence": _schema(("intelligenceid", _L), ("siid", _L), ("intelligencedate", _TS)),
    "vigilance": _schema(("vigilanceid", _L), ("siid", _L), ("occurdate", _TS)),
}

DIMENSIONS = ("vertical", "business", "site")

# Per fact table: its id column (copies share it), its day or time column, and
# whether that column is a time stamp rather than a report day.
FACTS: dict[str, tuple[str, str, bool]] = {
    "dsragencysecstaff": ("dsrid", "dsrdate", False),
    "dsrsecstaffonroll": ("dsrid", "dsrdate", False),
    "dsrsecauto": ("dsrid", "dsrdate", False),
    "dsrvisitormvmt": ("dsrid", "dsrdate", False),
    "dsrkeyhighlights": ("seq", "dsrdate", False),
    "dsrstatus": ("dsrstatusid", "dsrdate", False),
    "incidents": ("incidentid", "occurdate", True),
    "intelligence": ("intelligenceid", "intelligencedate", True),
    "vigilance": ("vigilanceid", "occurdate", True),
}

# Organisation columns every dashboard row carries, in table order.
ORG_COLUMNS = ("vid", "buid", "siid", "vname", "buname", "siname", "vcode", "bucode", "sicode")
ORG_TYPES: dict[str, T.DataType] = {
    "vid": _L, "buid": _L, "siid": _L, "vname": _S, "buname": _S, "siname": _S,
    "vcode": _S, "bucode": _S, "sicode": _S,
}
LABEL_COLUMNS = ("vname", "buname", "siname", "vcode", "bucode", "sicode")
