"""Model settings.

Every price, cost and threshold that shapes a run lives in one frozen
``ModelConfig`` so that a scenario is a value, not a code path.  The
defaults are the modelling choices of the historical merit-order model
this library rebuilds; change them with ``dataclasses.replace``.
"""

from __future__ import annotations

from dataclasses import dataclass

# Gas pricing methods: 1 = plant-month receipt prices, 2 = regional hub
# price of the day, 3 = national benchmark price of the day.
PRICE_METHODS = (1, 2, 3)


@dataclass(frozen=True)
class ModelConfig:
    year: int = 2024
    # Year of the registry and unit rows that describe the plants, if not the model year.
    plant_data_year: int | None = None
    # Fixed fuel prices in $/MMBtu for fuels that are not market priced.
    fixed_fuel_prices: tuple = (("OIL", 10.0), ("BIOMASS", 2.0), ("NUCLEAR", 7.5))
    # Variable operating cost in $/MWh by fuel; unlisted fuels pay 0.
    vom_by_fuel: tuple = (("OIL", 0.0), ("BIOMASS", 5.0), ("NUCLEAR", 2.0),
                          ("COAL", 5.0), ("GAS", 3.0))
    # Combustion turbines pay this VOM whatever they burn.
    turbine_group: str = "Combustion turbine"
    turbine_vom: float = 7.0
    # Reliability region whose fuel receipts price the fleet.
    receipt_region: str = "RFC"
    # Monitored units of these source categories count toward plant heat input.
    utility_categories: tuple = ("Electric Utility", "Cogeneration", "Small Power Producer")
    # Observed output of these fuel types enters the stack as zero-cost blocks.
    must_run_fuel_types: tuple = ("Hydro", "Solar", "Wind", "Nuclear",
                                  "Other Renewables", "Storage")
    # Tie-break order of fuels at equal cost; unlisted fuels and null go last.
    merit_fuel_order: tuple = ("WIND", "SOLAR", "HYDRO", "NUCLEAR", "GAS", "COAL",
                               "OIL", "STORAGE", "OTHER RENEWABLES", "OTHF")
    # A registry plant is active if it burns this fuel or ran above this factor.
    always_active_fuel: str = "OIL"
    min_capacity_factor: float = 0.01
    # Net capacity below this many MW is zeroed.
    min_net_capacity_mw: float = 1.0
    # Registry nominal heat rates above this (Btu/kWh) are treated as missing.
    max_nominal_heat_rate: float = 100000.0
    # Short tons to metric tons, for monitored CO2.
    co2_short_to_metric: float = 0.907185
    pounds_per_ton: float = 2000.0
    # Method 1 uses this month's plant prices for every date when set
    # (the historical model used January); None uses the date's month.
    plant_price_month: int | None = None
    # Observed output stamped at local start hour h serves hour ending h + offset.
    must_run_hour_offset: int = 1
    # Costs are ranked after rounding to this many decimals.
    cost_rank_decimals: int = 6
    # MW are summed and compared as decimals with this many decimals.
    mw_decimals: int = 6
    # Label of a marginal must-run block in results.
    must_run_label: str = "Non-fossil"

    @property
    def fleet_year(self) -> int:
        return self.year if self.plant_data_year is None else self.plant_data_year

    @property
    def mw_type(self) -> str:
        return f"decimal(28,{self.mw_decimals})"

    @property
    def sum_type(self) -> str:
        return f"decimal(38,{self.mw_decimals})"


DEFAULT = ModelConfig()


def check_methods(methods) -> tuple:
    """Normalise a method or collection of methods; reject unknown ones."""
    if isinstance(methods, int):
        methods = (methods,)
    out = tuple(sorted({int(m) for m in methods}))
    bad = [m for m in out if m not in PRICE_METHODS]
    if bad or not out:
        raise ValueError(f"unknown gas pricing method(s) {bad or methods}; use 1, 2 or 3")
    return out
