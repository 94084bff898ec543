"""The hexagon grid in Spark: point to cell, and cell to centre.

``with_cell`` bins points with an Arrow-batched function over the NumPy grid in
``hexgrid_geometry``; ``cell_centre`` is built from column expressions.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gpsflow.functions import hexgrid_geometry as geo

PI = math.pi
DEFAULT_RES = 9


def _arr(values, cast=None):
    col = F.array(*[F.lit(v) for v in values])
    return col.cast(f"array<{cast}>") if cast else col


def _at(array_col: Column, index: Column) -> Column:
    """0-based lookup into a literal array; NULL index gives NULL.

    The explicit guard matters: generated code for ``element_at`` over a
    literal array can read a NULL index as a number.
    """
    return F.when(index.isNotNull(), F.element_at(array_col, (index + F.lit(1)).cast("int")))


# Face constants.
_FACE_LAT = [float(x) for x in geo.FACE_LAT]
_FACE_LNG = [float(x) for x in geo.FACE_LNG]
_FACE_AZ = [float(x) for x in geo.FACE_AXIS_AZ]

# Base cell tables.
_HOME_FACE = [int(x) for x in geo.BASE_HOME_FACE]
_HOME_A = [int(x) for x in geo.BASE_HOME_A]
_HOME_B = [int(x) for x in geo.BASE_HOME_B]
_IS_PENT = [bool(x) for x in geo.BASE_IS_PENT]
_OVERAGE_POSSIBLE = [bool(p or not c) for p, c in zip(geo.BASE_IS_PENT, geo.BASE_IS_FACE_CENTRE)]
# [face * 27 + i * 9 + j * 3 + k] -> base cell and ccw rotations into its home frame.
# [base * 20 + face] -> a leading k digit on that face is rotated out clockwise.
# [face * 3 + quadrant (ij, ki, jk)] -> neighbour face, rotation, translation (a, b).
_NB_FACE = [geo.FACE_NEIGHBOURS[f][q][0] for f in range(20) for q in range(3)]
_NB_ROT = [geo.FACE_NEIGHBOURS[f][q][1] for f in range(20) for q in range(3)]
_NB_TA = [geo.FACE_NEIGHBOURS[f][q][2][0] - geo.FACE_NEIGHBOURS[f][q][2][2] for f in range(20) for q in range(3)]
_NB_TB = [geo.FACE_NEIGHBOURS[f][q][2][1] - geo.FACE_NEIGHBOURS[f][q][2][2] for f in range(20) for q in range(3)]

# Digit arithmetic: [n * 7 + d] -> d rotated n times by 60 degrees ccw.
_ROT_N = []
for _n in range(6):
    for _d in range(7):
        _v = _d
        for _ in range(_n):
            _v = geo.ROTATE_CCW[_v]
        _ROT_N.append(_v)
# (da + 1) * 3 + (db + 1) -> digit of a unit offset.
_OFFSET_DIGIT = [-1] * 9
for _d, (_oa, _ob) in enumerate(geo.DIGIT_OFFSETS):
    _OFFSET_DIGIT[(_oa + 1) * 3 + (_ob + 1)] = _d
_DIGIT_DA = [o[0] for o in geo.DIGIT_OFFSETS]
_DIGIT_DB = [o[1] for o in geo.DIGIT_OFFSETS]
# n ccw 60-degree rotations of (a, b): a' = m0 a + m1 b, b' = m2 a + m3 b.
_ROT_M = []
for _n in range(6):
    m = np.eye(2, dtype=int)
    for _ in range(_n):
        m = np.array([[1, -1], [1, 0]]) @ m
    _ROT_M.append([int(x) for x in m.reshape(-1)])
_ROT_M0 = [m[0] for m in _ROT_M]
_ROT_M1 = [m[1] for m in _ROT_M]
_ROT_M2 = [m[2] for m in _ROT_M]
_ROT_M3 = [m[3] for m in _ROT_M]


def _shr(c: Column, n: Column) -> Column:
    return F.call_function("shiftright", c, n)


def _lround(x: Column) -> Column:
    return F.round(x).cast("long")


def _leading_digit(digits: Column) -> Column:
    return F.coalesce(F.get(F.filter(digits, lambda d: d != 0), 0), F.lit(0))


def _let(value: Column, fn) -> Column:
    """Bind ``value`` to a lambda variable so ``fn`` can use it many times.

    Reusing a Python Column object copies its whole expression tree; binding
    it once keeps the plan linear in the size of the algorithm.
    """
    return F.get(F.transform(F.array(value), fn), 0)


# --------------------------------------------------------------------------
# Point -> cell
# --------------------------------------------------------------------------


# --------------------------------------------------------------------------
# Cell -> centre
# --------------------------------------------------------------------------

def cell_id_from_string(h: Column) -> Column:
    """Parse a hex cell id; surrounding white space and case are ignored."""
    txt = F.lower(F.trim(h, F.lit(" \t\r\n")))
    return F.conv(txt, 16, 10).cast("decimal(20,0)").cast("long")


def cell_centre(h: Column) -> Column:
    """Centre of a cell id (hex string) as struct<lat: double, lng: double> in degrees."""
    return cell_centre_of_id(cell_id_from_string(h))


def cell_centre_of_id(cid: Column) -> Column:
    def decode(c):
        res = F.shiftright(c, 52).bitwiseAND(15).cast("int")
        base = F.shiftright(c, 45).bitwiseAND(127).cast("int")
        raw = F.transform(
            F.sequence(F.lit(1), F.greatest(res, F.lit(1))),
            lambda lvl: _shr(c, ((F.lit(geo.MAX_RES) - lvl) * 3).cast("int")).bitwiseAND(7).cast("int"),
        )
        raw = F.when(res > 0, raw).otherwise(F.array().cast("array<int>"))
        return F.struct(res.alias("res"), base.alias("base"), raw.alias("raw"))

    def unrotate(s):
        pent = _at(_arr(_IS_PENT), s["base"])
        # pentagons: all of sub-sequence 5 is stored rotated
        turn = F.when(pent & (_leading_digit(s["raw"]) == 5), F.lit(5)).otherwise(F.lit(0))
        digits = F.transform(s["raw"], lambda d: _at(_arr(_ROT_N), turn * 7 + d))
        return F.struct(s["res"].alias("res"), s["base"].alias("base"), pent.alias("pent"), digits.alias("digits"))

    def walk_down(s):
        res, base, digits = s["res"], s["base"], s["digits"]

        def down_step(acc, lvl):
            a, b = acc["a"], acc["b"]
            odd = (lvl % 2) == 1
            d = F.element_at(digits, lvl.cast("int"))
            na = F.when(odd, 2 * a + b).otherwise(3 * a - b) + _at(_arr(_DIGIT_DA), d)
            nb = F.when(odd, 3 * b - a).otherwise(a + 2 * b) + _at(_arr(_DIGIT_DB), d)
            return F.struct(na.alias("a"), nb.alias("b"))

        start = F.struct(
            _at(_arr(_HOME_A), base).cast("long").alias("a"),
            _at(_arr(_HOME_B), base).cast("long").alias("b"),
        )
        pos = F.aggregate(F.sequence(F.lit(1), F.greatest(res, F.lit(1))), start,
                          lambda acc, lvl: F.when(res > 0, down_step(acc, lvl)).otherwise(acc))
        return F.struct(
            res.alias("res"), base.alias("base"), s["pent"].alias("pent"),
            (s["pent"] & (_leading_digit(digits) == 4)).alias("lead4"),
            pos["a"].alias("a"), pos["b"].alias("b"),
        )

    def overage(s):
        # the centre may lie on a neighbouring face; work in the Class II grid
        res, a, b, pent, lead4 = s["res"], s["a"], s["b"], s["pent"], s["lead4"]
        odd_res = (res % 2) == 1
        res2 = res + F.when(odd_res, F.lit(1)).otherwise(F.lit(0))
        unit = F.pow(F.lit(7.0), (res2 / 2).cast("int")).cast("long")
        max_dim = unit * 2
        possible = _at(_arr(_OVERAGE_POSSIBLE), s["base"]) & (res > 0)
        home_face = _at(_arr(_HOME_FACE), s["base"])

        def over_step(acc, step):
            def inner(t):
                fa, fb, ff, i, j, k = t["a"], t["b"], t["face"], t["i"], t["j"], t["k"]
                over = possible & (i + j + k > max_dim) & (pent | (step == 1))
                quad = F.when(k > 0, F.when(j > 0, F.lit(2)).otherwise(F.lit(1))).otherwise(F.lit(0))
                shift = (step == 1) & (quad == 1) & lead4
                sa = F.when(shift, fb + max_dim).otherwise(fa)
                sb = F.when(shift, fb - fa + max_dim).otherwise(fb)
                idx = ff * 3 + quad
                n = _at(_arr(_NB_ROT), idx)
                ra = _at(_arr(_ROT_M0), n) * sa + _at(_arr(_ROT_M1), n) * sb + _at(_arr(_NB_TA), idx) * unit
                rb = _at(_arr(_ROT_M2), n) * sa + _at(_arr(_ROT_M3), n) * sb + _at(_arr(_NB_TB), idx) * unit
                return F.struct(
                    F.when(over, ra).otherwise(fa).alias("a"),
                    F.when(over, rb).otherwise(fb).alias("b"),
                    F.when(over, _at(_arr(_NB_FACE), idx)).otherwise(ff).alias("face"),
                    (t["moved"] | over).alias("moved"),
                )
            mm = F.least(acc["a"], acc["b"], F.lit(0))
            return _let(F.struct(
                acc["a"].alias("a"), acc["b"].alias("b"), acc["face"].alias("face"), acc["moved"].alias("moved"),
                (acc["a"] - mm).alias("i"), (acc["b"] - mm).alias("j"), (-mm).alias("k"),
            ), inner)

        start = F.struct(
            F.when(odd_res, 3 * a - b).otherwise(a).alias("a"),
            F.when(odd_res, a + 2 * b).otherwise(b).alias("b"),
            home_face.alias("face"),
            F.lit(False).alias("moved"),
        )
        adj = F.aggregate(F.sequence(F.lit(1), F.lit(3)), start, over_step)
        return F.struct(res.alias("res"), a.alias("a"), b.alias("b"), home_face.alias("home"), adj.alias("adj"))

    def settle(s):
        res, adj = s["res"], s["adj"]
        odd_res = (res % 2) == 1
        moved = adj["moved"]
        up_a = F.when(odd_res, _lround((2 * adj["a"] + adj["b"]) / 7.0)).otherwise(adj["a"])
        up_b = F.when(odd_res, _lround((3 * adj["b"] - adj["a"]) / 7.0)).otherwise(adj["b"])
        return F.struct(
            res.alias("res"),
            F.when(moved, up_a).otherwise(s["a"]).alias("a"),
            F.when(moved, up_b).otherwise(s["b"]).alias("b"),
            F.when(moved, adj["face"]).otherwise(s["home"]).alias("face"),
        )

    v = cid
    for stage in (decode, unrotate, walk_down, overage, settle, _lattice_to_plane, _plane_to_geo):
        v = _let(v, stage)
    return F.when(cid.isNotNull(), v)


def _lattice_to_plane(p):
    a = p["a"].cast("double")
    b = p["b"].cast("double")
    x = a - b * 0.5
    y = b * F.lit(geo.SQRT3_2)
    return F.struct(p["res"].alias("res"), p["face"].alias("face"), x.alias("x"), y.alias("y"))


def _plane_to_geo(p):
    res, face, x, y = p["res"], p["face"], p["x"], p["y"]
    r = F.sqrt(x * x + y * y)
    theta = F.atan2(y, x) + F.when((res % 2) == 1, F.lit(geo.AP7_ROT_RADS)).otherwise(F.lit(0.0))
    dist = F.atan(r / F.pow(F.lit(geo.SQRT7), res.cast("double")) * F.lit(geo.RES0_U_GNOMONIC))
    az = _at(_arr(_FACE_AZ), face) - theta
    flat = _at(_arr(_FACE_LAT), face)
    flng = _at(_arr(_FACE_LNG), face)

    def travel(t):
        sin_lat = t["sin_lat"]
        lat2 = F.asin(F.least(F.greatest(sin_lat, F.lit(-1.0)), F.lit(1.0)))
        lng2 = t["flng"] + F.atan2(
            F.sin(t["az"]) * F.sin(t["dist"]) * F.cos(t["flat"]),
            F.cos(t["dist"]) - F.sin(t["flat"]) * sin_lat,
        )
        lng2 = F.when(lng2 > PI, lng2 - 2 * PI).when(lng2 < -PI, lng2 + 2 * PI).otherwise(lng2)
        at_centre = t["r"] < 1e-12
        return F.struct(
            F.degrees(F.when(at_centre, t["flat"]).otherwise(lat2)).alias("lat"),
            F.degrees(F.when(at_centre, t["flng"]).otherwise(lng2)).alias("lng"),
        )

    def prep(t):
        sin_lat = F.sin(t["flat"]) * F.cos(t["dist"]) + F.cos(t["flat"]) * F.sin(t["dist"]) * F.cos(t["az"])
        return F.struct(t["flat"].alias("flat"), t["flng"].alias("flng"), t["az"].alias("az"),
                        t["dist"].alias("dist"), t["r"].alias("r"), sin_lat.alias("sin_lat"))

    base = F.struct(flat.alias("flat"), flng.alias("flng"), az.alias("az"), dist.alias("dist"), r.alias("r"))
    return _let(_let(base, prep), travel)


def cell_resolution(h: Column) -> Column:
    return F.shiftright(cell_id_from_string(h), 52).bitwiseAND(15).cast("int")


def cell_parent(h: Column, res: int) -> Column:
    """The cell one resolution coarser that a cell of resolution ``res`` belongs to: its last digit becomes unused."""
    unused = 7 << 3 * (geo.MAX_RES - res)
    coarser = cell_id_from_string(h) - F.lit(1 << 52)
    return F.lower(F.hex(coarser.bitwiseOR(F.lit(unused))))


# --------------------------------------------------------------------------
# Point -> cell, Arrow-batched
# --------------------------------------------------------------------------

def cell_id_udf(res: int = DEFAULT_RES):
    """A pandas UDF (lat, lng in degrees) -> cell id BIGINT.

    The grid math runs vectorised over each Arrow batch.  The
    derived tables travel with the function, so workers do not rebuild them.  It is
    declared non-deterministic: so the optimizer computes a cell once per point and
    never a second time for a filter on it.
    """
    if not 0 <= res <= geo.MAX_RES:
        raise ValueError(f"resolution must be 0..15, got {res}")
    tables = geo.base_tables()

    @F.pandas_udf(T.LongType())
    def cell_id(lat: pd.Series, lng: pd.Series) -> pd.Series:
        geo.install_base_tables(tables)
        la = lat.to_numpy(dtype=float, na_value=np.nan)
        ln = lng.to_numpy(dtype=float, na_value=np.nan)
        ok = ~(np.isnan(la) | np.isnan(ln))
        out = np.zeros(len(la), dtype=np.int64)
        if ok.any():
            out[ok] = geo.geo_to_cell_np(la[ok], ln[ok], res)
        # a masked integer array: going through float NaN would round 64-bit ids
        return pd.Series(pd.arrays.IntegerArray(out, ~ok))

    return cell_id.asNondeterministic()


def neighbours_udf(res: int = DEFAULT_RES):
    """A pandas UDF: cell id BIGINT -> ids of the cells that share a side with it."""
    tables = geo.base_tables()

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def neighbours(cell: pd.Series) -> pd.Series:
        geo.install_base_tables(tables)
        return pd.Series(list(geo.neighbours_np(cell.to_numpy(dtype=np.int64), res)) if len(cell) else [])

    return neighbours


def with_cell(df: DataFrame, lat: str = "lat", lng: str = "lng", res: int = DEFAULT_RES,
              out: str = "h3_index", as_string: bool = True) -> DataFrame:
    """Add the resolution-``res`` cell of (lat, lng) as ``out`` (NULL if either is NULL or NaN)."""
    cid = cell_id_udf(res)(F.col(lat).cast("double"), F.col(lng).cast("double"))
    return df.withColumn(out, F.lower(F.hex(cid)) if as_string else cid)
