"""A weekly retail sales and forecast data mart built on Apache Spark."""

from tillmart.plans.analysis import Analysis
from tillmart.plans.mart import Keep, Mart, Years
from tillmart.plans.runner import MartRun
from tillmart.settings import Settings
from tillmart.sources.raw import Sources
from tillmart.sources.workspace import Workspace

__all__ = [
    "Analysis",
    "Keep",
    "Mart",
    "MartRun",
    "Settings",
    "Sources",
    "Workspace",
    "Years",
]
