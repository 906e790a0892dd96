import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def rows_close(left, right, rel=1e-7, abs_tol=1e-9):
    """Compare two lists of tuples as multisets, numbers within tolerance."""
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    def key(r):
        return tuple("" if v is None else str(_norm(v)) for v in r)

    a, b = sorted(left, key=key), sorted(right, key=key)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if u is None or v is None:
                if u is not v and not (u is None and v is None):
                    return False, f"{x} vs {y}"
            elif isinstance(u, (int, float)) and isinstance(v, (int, float)):
                if math.isnan(float(u)) and math.isnan(float(v)):
                    continue
                if not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{x} vs {y}"
            elif str(u) != str(v):
                return False, f"{x} vs {y}"
    return True, ""
