"""Data quality gates for each stage of the mart, evaluated by ``sparkmart.quality.suite.run_checks``."""

from __future__ import annotations

from sparkmart.quality.measures import (
    SchemaMeasure,
    duplicate_count,
    failed_where,
    invalid_count,
    minimum,
    missing_count,
)
from sparkmart.quality.suite import Check, at_most
from sparkmart.sources.layouts import COMPANIES, PRICES

DIM_COMPANY_COLUMNS = {
    "company_id": "string",
    "company_name": "string",
    "zip": "string",
    "country": "string",
    "industry": "string",
    "valuation": "bigint",
}
DIM_LOCALS_COLUMNS = {"company_id": "string", "lat": "double", "long": "double"}
DIM_DATETIME_COLUMNS = {
    "datetime_id": "string",
    "datetime": "timestamp",
    "day": "string",
    "month": "string",
    "year": "string",
    "hour": "string",
    "minute": "string",
    "weekday": "bigint",
}
FCT_STOCK_COLUMNS = {"company_id": "string", "datetime_id": "string", "price": "double"}

SOURCE_GATE = tuple(
    Check(
        layout.table,
        SchemaMeasure({field.column: field.type for field in layout.fields}),
    )
    for layout in (PRICES, COMPANIES)
)

TRANSFORM_GATE = (
    Check("dim_company", SchemaMeasure(DIM_COMPANY_COLUMNS)),
    Check("dim_company", duplicate_count("company_id")),
    Check("dim_company", missing_count("company_id")),
    Check("dim_locals", SchemaMeasure(DIM_LOCALS_COLUMNS)),
    Check("dim_locals", duplicate_count("company_id")),
    Check("dim_locals", missing_count("company_id")),
    Check("dim_locals", missing_count("lat")),
    Check("dim_locals", missing_count("long")),
    Check("dim_datetime", SchemaMeasure(DIM_DATETIME_COLUMNS)),
    Check("dim_datetime", duplicate_count("datetime_id")),
    Check("dim_datetime", missing_count("datetime_id")),
    # Sunday is 1, so this rejects Saturdays. Sunday is valid because its UTC evening is Monday at eastern exchanges.
    Check("dim_datetime", invalid_count("weekday", valid_min=0, valid_max=6)),
    Check("fct_stock", SchemaMeasure(FCT_STOCK_COLUMNS)),
    Check("fct_stock", missing_count("company_id")),
    Check("fct_stock", failed_where("price < 0", column="price")),
)

REPORT_GATE = (
    Check("report_top_companies", missing_count("symbol")),
    Check("report_top_companies", minimum("value"), fail_if=at_most(0)),
    Check("report_companies_localization", missing_count("symbol")),
    Check("report_companies_localization", missing_count("value")),
    Check("report_companies_localization", missing_count("latitud")),
    Check("report_companies_localization", missing_count("longitud")),
    Check("report_prices_by_date", missing_count("date")),
)
