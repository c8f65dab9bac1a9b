"""DuckDB SQL equivalent of `plans.significance.sign_test`; other tests need special functions."""

from tickertone.plans.comparison_sql import WIN_LOSS_TIE

SIGN_TEST = f"""
    SELECT experiment_id, metric, wins, losses,
        if(wins > losses,
           list_sum(list_transform(
               range(wins, n + 1),
               lambda k: exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) - n * ln(2)))),
           NULL) AS p_value,
        coalesce(p_value < 0.05, false) AS significant
    FROM (SELECT *, wins + losses AS n FROM ({WIN_LOSS_TIE}))"""
