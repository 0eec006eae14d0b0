"""Workbook-specific logic beyond column mapping and casting. Importing this registers the built-in transforms."""

from finsheet.transforms import business_plan, credit, ledgers, master_data, statements
from finsheet.transforms.registry import (
    Context,
    Link,
    Transform,
    link_of,
    transform,
    transform_of,
)

__all__ = [
    "Context",
    "Link",
    "Transform",
    "business_plan",
    "credit",
    "ledgers",
    "link_of",
    "master_data",
    "statements",
    "transform",
    "transform_of",
]
