"""Order-preserving numeric buckets (bands) for partitioning ranking work without a global sort.

Bands are logarithmic, so their boundaries do not require a scan of the data. They are nested:

* there are about 2**22 coarse bands in total, and each holds at most 2**14 distinct floats;
* a coarse band holds 2**21 fine bands, and a fine band about 2**21 distinct doubles.

A window over the distinct values of one band, or over the bands of one group, therefore has a
bounded number of rows regardless of group size.
"""

FINE_BANDS_PER_OCTAVE = 2**31
FINE_BITS_PER_COARSE_BAND = 21

# The magnitude of every finite non-zero double lies between 2**-OCTAVES and 2**OCTAVES.
OCTAVES = 1100


def fine_band(value: str) -> str:
    exponent = f"least(log2(abs(double({value}))), {OCTAVES}D)"
    magnitude = f"floor(({exponent} + {OCTAVES}D) * {FINE_BANDS_PER_OCTAVE}D)"
    return f"(bigint(signum(nanvl(double({value}), 1D))) * {magnitude})"


def coarse_band(value: str) -> str:
    return f"shiftright({fine_band(value)}, {FINE_BITS_PER_COARSE_BAND})"
