"""Load accounting and bank workbooks from multiple companies into a star schema with Spark."""

from finsheet.config import Config, ConfigError, Feed, Field, Sheet
from finsheet.plans.workspace import Workspace
from finsheet.sources.landing import LandingFolder
from finsheet.sources.warehouse import Warehouse
from finsheet.transforms import Context, transform

__all__ = [
    "Config",
    "ConfigError",
    "Context",
    "Feed",
    "Field",
    "LandingFolder",
    "Sheet",
    "Warehouse",
    "Workspace",
    "transform",
]
