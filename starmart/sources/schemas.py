"""Declared schemas of the twelve operational source tables.

Raw exports carry dates as text (``6/1/2023``); they are typed by the cleaning
steps, not at read time, so a bad date never fails a read.  Ids are 64-bit
integers, amounts doubles, everything else text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

_TYPES = {"long": LongType(), "double": DoubleType(), "string": StringType()}


@dataclass(frozen=True)
class TableSpec:
    """How one source table looks and which rules apply to it."""

    name: str
    ddl: str
    # Text columns that hold month/day/year dates.
    date_columns: tuple[str, ...] = ()
    # Rows sharing the key are exact copies, so deduplicating on the key alone is
    # the same as deduplicating whole rows (and much cheaper to shuffle).
    copies_share_key: bool = False
    # For tables whose ids may repeat with other values: the columns that decide
    # which row is the current one (latest first column, then larger second).
    latest_by: tuple[str, ...] = ()

    @property
    def fields(self) -> list[tuple[str, str]]:
        """(name, type) pairs, read from the DDL text without a Spark session."""
        return [tuple(part.split()) for part in self.ddl.split(",")]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(n, _TYPES[t]) for n, t in self.fields])

    @property
    def columns(self) -> list[str]:
        return [n for n, _ in self.fields]

    @property
    def key(self) -> str:
        return self.columns[0]


TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        TableSpec(
            "address",
            "address_id long, street_address string, city string, state string, "
            "zip_code string, latitude double, longitude double",
        ),
        TableSpec(
            "client",
            "client_id long, client_name string, client_gender string, client_phone string, "
            "client_email string, client_dob string, address_id long",
            date_columns=("client_dob",),
        ),
        TableSpec(
            "agent",
            "agent_id long, agent_name string, agent_gender string, agent_phone string, "
            "agent_email string, agent_dob string, address_id long, hire_date string, "
            "title string",
            date_columns=("agent_dob", "hire_date"),
        ),
        TableSpec(
            "owner",
            "owner_id long, owner_name string, owner_gender string, owner_phone string, "
            "owner_email string, owner_dob string, address_id long",
            date_columns=("owner_dob",),
        ),
        TableSpec(
            "features",
            "feature_id long, lot_area_sqft long, no_bedrooms long, no_bathrooms long, "
            "no_kitchens long, no_floors long, parking_area_sqft long, year_built long, "
            "condition_rating long",
        ),
        TableSpec(
            "property",
            "property_id long, address_id long, owner_id long, agent_id long, "
            "feature_id long, listing_date string, listing_type string, asking_amount double",
            date_columns=("listing_date",),
            latest_by=("listing_date", "asking_amount"),
        ),
        TableSpec(
            "maintenance",
            "maintenance_id long, property_id long, maintenance_date string, "
            "maintenance_type string, cost double, description string",
            date_columns=("maintenance_date",),
            copies_share_key=True,
        ),
        TableSpec(
            "visit",
            "visit_id long, property_id long, visit_date string, client_id long, "
            "description string",
            date_columns=("visit_date",),
            copies_share_key=True,
        ),
        TableSpec(
            "commission",
            "commission_id long, commission_rate double, commission_amount double, "
            "payment_method string, payment_date string",
            date_columns=("payment_date",),
            latest_by=("payment_date", "commission_amount"),
        ),
        TableSpec(
            "sale",
            "sale_id long, property_id long, sale_date string, client_id long, "
            "commission_id long, sale_amount double",
            date_columns=("sale_date",),
            latest_by=("sale_date", "sale_amount"),
        ),
        TableSpec("contract", "contract_id long, contract_terms string"),
        TableSpec(
            "rent",
            "rent_id long, property_id long, agreement_date string, rent_start_date string, "
            "rent_end_date string, rent_amount double, client_id long, commission_id long, "
            "contract_id long",
            date_columns=("agreement_date", "rent_start_date", "rent_end_date"),
            copies_share_key=True,
        ),
    ]
}

SOURCE_TABLES: tuple[str, ...] = tuple(TABLES)

# Tables that feed the star schema.
STAR_INPUTS: tuple[str, ...] = (
    "sale", "rent", "property", "commission", "maintenance", "visit",
    "address", "agent", "features",
)


@dataclass(frozen=True)
class Relation:
    child: str
    column: str
    parent: str
    parent_column: str = field(default="")

    @property
    def parent_key(self) -> str:
        return self.parent_column or TABLES[self.parent].key


# Foreign keys between the source tables (child column -> parent id).
RELATIONS: tuple[Relation, ...] = (
    Relation("property", "address_id", "address"),
    Relation("client", "address_id", "address"),
    Relation("agent", "address_id", "address"),
    Relation("owner", "address_id", "address"),
    Relation("property", "owner_id", "owner"),
    Relation("property", "agent_id", "agent"),
    Relation("property", "feature_id", "features"),
    Relation("maintenance", "property_id", "property"),
    Relation("visit", "property_id", "property"),
    Relation("sale", "property_id", "property"),
    Relation("rent", "property_id", "property"),
    Relation("visit", "client_id", "client"),
    Relation("sale", "client_id", "client"),
    Relation("rent", "client_id", "client"),
    Relation("sale", "commission_id", "commission"),
    Relation("rent", "commission_id", "commission"),
    Relation("rent", "contract_id", "contract"),
)

# The nine numeric columns of ``features``, in declared order.
FEATURE_COLUMNS: tuple[str, ...] = (
    "feature_id", "lot_area_sqft", "no_bedrooms", "no_bathrooms", "no_kitchens",
    "no_floors", "parking_area_sqft", "year_built", "condition_rating",
)
