"""Adaptive street-lighting planner on Spark.

Turns stored weather, sun and moon, electricity-price, public-event and lamp
feeds into a recommended brightness per zone and hour for every planning run
(one site and one run date), with the intensity and CO2 saved and a next-day
price forecast. Every operator is a function from DataFrames to DataFrames;
nothing is collected to the driver.
"""

from lightplan.config import PlanConfig

__all__ = ["PlanConfig"]
