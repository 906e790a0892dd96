"""Building blocks shared by the operators: column roles and quoting, the
shared statistics passes, exact bounded quantiles, exact k-th smallest
values, bucketed ranks and a few special functions (t tail, normal quantile,
Shapiro-Wilk)."""
