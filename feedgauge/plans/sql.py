"""SQL fragments shared by the ``sql`` modules, which define a DuckDB reference query for each job.

The queries favor obvious correctness over performance. Tests run them against views named after
the input tables and compare the results with the job output. The jobs themselves never run them.
"""


def _utc_subquery(table: str) -> str:
    return f"""(
    SELECT *, time::DATE AS event_date, date_trunc('week', time)::DATE AS week_start,
           time_bucket(INTERVAL 15 MINUTE, time) AS ts
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(time)) AS time, make_timestamp(epoch_us(loaded_at)) AS loaded_at)
          FROM {table})
)"""


ACTION_CTES = f"feed AS {_utc_subquery('feed_actions')}, messages AS {_utc_subquery('message_actions')}"

VIEWS_AND_LIKES = "count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes"

USER_VIEWS_AND_LIKES = VIEWS_AND_LIKES.replace("count(*)", "count(user_id)")


def sum_columns_sql(*columns: str) -> str:
    """Return SQL that sums each column as a bigint, keeping its name and defaulting to 0."""
    return ", ".join(
        f"coalesce(sum({column}), 0)::BIGINT AS {column}" for column in columns
    )


def normal_p(z: str) -> str:
    """Return SQL for twice the standard normal upper-tail probability at ``z``."""
    return _upper_tail_integral(z, "ln(2 / sqrt(2 * pi())) - x * x / 2")


def student_p(t: str, dof: str) -> str:
    """Return SQL for the two-sided p-value of Student's ``t`` with ``dof`` degrees of freedom."""
    log_scale = (
        f"ln(2) + lgamma(({dof} + 1) / 2) - lgamma({dof} / 2) - ln({dof} * pi()) / 2"
    )
    return _upper_tail_integral(
        f"abs({t})", f"{log_scale} - ({dof} + 1) / 2 * ln(1 + x * x / {dof})"
    )


def chi_square_p(statistic: str, dof: str) -> str:
    """Return SQL for the chi-square upper-tail probability at ``statistic``; null if ``dof`` is 0."""
    half_dof = f"(nullif({dof}, 0) / 2)"
    return _upper_tail_integral(
        statistic,
        f"({half_dof} - 1) * ln(x) - x / 2 - {half_dof} * ln(2) - lgamma({half_dof})",
    )


def _upper_tail_integral(lower_bound: str, log_density: str) -> str:
    """Return SQL that integrates a density in ``x`` above ``lower_bound`` by double-exponential quadrature."""
    offset = "exp(pi() / 2 * sinh(node / 128))"
    density = f"[exp({log_density}) FOR x IN [{lower_bound} + {offset}]][1]"
    return f"list_sum([{density} * {offset} * pi() / 2 * cosh(node / 128) / 128 FOR node IN range(-576, 577)])"
