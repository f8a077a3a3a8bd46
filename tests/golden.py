"""A hand-built series whose bars were worked out from the measure definitions.

Symbol AAAUSDT, one update per delivery, minute m at T0 + 60 * m.
"""

T0 = 1704067200

# seq, minute, op, hi, lo, cl, volume, amount, trades, buy_volume, buy_amount
GOLDEN_UPDATES = [
    (1, 0, 100, 101, 100, 101, 1, 101, 1, 1, 101),   # partial, replaced by seq 2
    (2, 0, 100, 104, 98, 102, 4, 408, 3, 2, 204),    # final revision
    (3, 1, 103, 106, 101, 105, 2, 210, 2, 1, 105),   # open differs from previous close
    (4, 0, 100, 999, 1, 500, 9, 900, 9, 9, 900),     # late: dropped
    (5, 4, 104, 105, 99, 99, 6, 594, 5, 3, 297),     # follows a gap
    (6, 5, 100, 110, 100, 109, 1, 109, 1, 0, 0),     # closes the first 5m bucket
    (7, 60, 108, 108, 108, 108, 1, 108, 1, 1, 108),  # closes the rest; itself withheld
]

# (interval, bucket start) -> expected measures
GOLDEN_BARS = {
    ("5m", T0): dict(
        op=100, hi=106, lo=98, cl=99, volume=12, amount=1212, trades=10, buy_volume=6,
        buy_amount=606, twap=102, twap_5m=None, cl_std=3, cl_diff_std=4.932883, hi_twap=105,
        lo_twap=99.333333, hi_op_max=2.666667, lo_op_min=-3, ln_hi_lo_mean=0.055527499,
        ln_hi_lo_sqr_mean=0.003109344,
    ),
    ("5m", T0 + 300): dict(
        op=100, hi=110, lo=100, cl=109, volume=1, amount=109, trades=1, buy_volume=0,
        buy_amount=0, twap=109, twap_5m=None, cl_std=0, cl_diff_std=0, hi_twap=110,
        lo_twap=100, hi_op_max=10, lo_op_min=0, ln_hi_lo_mean=0.095310180,
        ln_hi_lo_sqr_mean=0.009084030,
    ),
    ("1h", T0): dict(
        op=100, hi=110, lo=98, cl=109, volume=13, amount=1321, trades=11, buy_volume=6,
        buy_amount=606, twap=103.75, twap_5m=104, cl_std=4.272002, cl_diff_std=6.551081,
        hi_twap=106.25, lo_twap=99.5, hi_op_max=4.5, lo_op_min=-2.25,
        ln_hi_lo_mean=0.065473169, ln_hi_lo_sqr_mean=0.004603016,
    ),
}


def golden_rows(market="perp", symbol="AAAUSDT", source="live"):
    return [
        (source, market, symbol, seq, 0, T0 + 60 * minute, *[float(v) for v in vals])
        for seq, minute, *vals in GOLDEN_UPDATES
    ]
