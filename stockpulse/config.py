"""Parameters of the demand pipeline, gathered in one frozen object.

Every job takes these as defaults; callers pass a modified copy
(``dataclasses.replace``) to run the same plan with other cutoffs or cuts.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class DemandConfig:
    # Series key and time grain.
    series_keys: tuple[str, ...] = ("product_code", "warehouse")
    # Text format of order dates: year/month/day without zero padding.
    order_date_format: str = "yyyy/M/d"
    # Time split: train before the first cutoff, test from the second on.
    train_cutoff: dt.date = dt.date(2016, 1, 1)
    test_cutoff: dt.date = dt.date(2016, 7, 1)
    # The category whose quantities dwarf the rest; kept out of the tree model.
    excluded_categories: tuple[str, ...] = ("Category_019",)
    # Syntetos-Boylan cuts on average demand interval and squared variation.
    adi_cut: float = 1.32
    cv2_cut: float = 0.49
    # Lag and trailing-window lengths, counted in observed monthly rows.
    lags: tuple[int, ...] = (1, 2, 3, 6, 12)
    windows: tuple[int, ...] = (3, 6, 12)
    # Levels of the indicator columns.
    warehouses: tuple[str, ...] = ("Whse_A", "Whse_C", "Whse_J", "Whse_S")
    demand_types: tuple[str, ...] = ("erratic", "intermittent", "lumpy", "smooth")
    # Boosted trees.
    boosting_rounds: int = 100
    seed: int = 42
    max_depth: int = 5
    min_instances_per_node: int = 20
    step_size: float = 0.1
    max_rounds: int = 1000
    # Layout of the model's input (fixed by configuration, so refits are reproducible).
    model_rows_per_partition: int = 100_000
    # From so many rows on, trees are grown on rows kept as bin numbers.
    binned_fit_rows: int = 1_000_000
    patience: int = 50
    # Longest lead time, in months, whose accuracy is measured.
    horizons: int = 6
    # Random search budget: trials, rounds per trial (None: as many as early
    # stopping finds best for the default parameters), fits at once on many rows.
    tuning_trials: int = 50
    tuning_rounds: int | None = None
    tuning_parallelism: int = 4
    # Croston smoothing constants searched: 0, 0.05, ..., 1.
    croston_alpha_steps: int = 20
    croston_min_nonzero: int = 2
    # Stock policy: service factor and lead time in months.
    service_factor: float = 2.33
    lead_time: float = 1.0
    # Deployment gate on smooth and erratic test rows.
    max_mae: float = 15000.0
    # Copies of a request (retries) are made within so many days of each other.
    retry_days: int = 1
    # Profiling.
    pareto_share: float = 0.8
    histogram_bins: int = 100
    report_bins: int = 80
    recent_rows: int = 20
    top_categories: int = 5
    top_features: int = 20
    model_segments: tuple[str, ...] = field(default=("smooth", "erratic"))

    @property
    def feature_columns(self) -> list[str]:
        """The model inputs, in their fixed order."""
        cols = ["month", "quarter", "year"]
        cols += [f"demand_lag{n}" for n in self.lags]
        for n in self.windows:
            cols += [f"demand_rolling_mean_{n}m", f"demand_rolling_std_{n}m"]
        cols += [f"warehouse_{w.lower()}" for w in self.warehouses]
        cols += [f"demand_type_{t}" for t in self.demand_types]
        return cols


DEFAULT_CONFIG = DemandConfig()
