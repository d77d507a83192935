"""gridmargin: merit-order dispatch and marginal-emissions analytics on Spark.

From plant registries, monitored unit emissions, fuel receipts, gas prices,
observed non-fossil output and hourly load, the library builds each hour's
merit-order supply stack per balancing area, finds the marginal plant with
its cost and CO2, NOx and SO2 rates, and summarizes, compares and checks the
results.  Every operator is a DataFrame transformation; the jobs in
``gridmargin.plans.jobs`` run them end to end from a data folder.
"""

from gridmargin.config import DEFAULT, ModelConfig

__all__ = ["DEFAULT", "ModelConfig"]
