"""Declared schemas of the staging and modelled tables.

Staging tables keep every column as text, bound by position. Modelled tables
carry the declared types; decimals are money per service.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
TOTAL = T.DecimalType(38, 2)


def _text(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


SERVICE_LINE_COLUMNS = [
    "npi", "last_name", "first_name", "middle_initial", "credentials", "entity_code",
    "street1", "street2", "city", "state", "state_fips", "zip", "ruca", "ruca_desc",
    "country", "provider_type", "medicare_participating", "hcpcs_code", "hcpcs_desc",
    "hcpcs_drug_ind", "place_of_service", "total_beneficiaries", "total_services",
    "total_bene_day_services", "avg_submitted_charge", "avg_allowed_amount",
    "avg_payment_amount", "avg_standardized_amount",
]
ENFORCEMENT_COLUMNS = [
    "case_id", "hosp_name", "hosp_address", "city", "state", "action", "date_of_action",
]
DIAGNOSIS_LINE_COLUMNS = ["raw_line"]

STAGING_MEDICARE = _text(SERVICE_LINE_COLUMNS)
STAGING_HOSPITALS = _text(ENFORCEMENT_COLUMNS)
STAGING_ICD10 = _text(DIAGNOSIS_LINE_COLUMNS)

_L, _S, _I = T.LongType(), T.StringType(), T.IntegerType()


def _typed(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DIM_DOCTORS = _typed([
    ("doctor_id", _L), ("npi_number", _L), ("first_name", _S), ("last_name", _S),
    ("specialty", _S), ("gender", _S), ("credentials", _S), ("city", _S), ("state", _S),
    ("entity_type", _S),
])
DIM_PROCEDURES = _typed([
    ("procedure_id", _L), ("hcpcs_code", _S), ("description", _S), ("category", _S),
    ("avg_medicare_payment", MONEY),
])
DIM_DEPARTMENTS = _typed([
    ("department_id", _L), ("department_name", _S), ("department_type", _S), ("floor", _I),
])
DIM_HOSPITALS = _typed([
    ("hospital_id", _L), ("hospital_name", _S), ("address", _S), ("city", _S), ("state", _S),
    ("compliance_status", _S),
])
DIM_DIAGNOSES = _typed([
    ("diagnosis_id", _L), ("icd10_code", _S), ("description", _S), ("category", _S),
])
FACT_CLAIMS = _typed([
    ("claim_id", _L), ("doctor_id", _L), ("procedure_id", _L), ("hospital_id", _L),
    ("department_id", _L), ("total_beneficiaries", _I), ("total_services", _I),
    ("billed_amount", MONEY), ("allowed_amount", MONEY), ("paid_amount", MONEY),
    ("standardized_amount", MONEY), ("place_of_service", _S),
])

# Modelled tables in the order they are built and written: dimensions first,
# because the fact refers to them.
MODEL_TABLES: dict[str, T.StructType] = {
    "dim_doctors": DIM_DOCTORS,
    "dim_procedures": DIM_PROCEDURES,
    "dim_departments": DIM_DEPARTMENTS,
    "dim_hospitals": DIM_HOSPITALS,
    "dim_diagnoses": DIM_DIAGNOSES,
    "fact_claims": FACT_CLAIMS,
}

MEASURE_COLUMNS = [
    "total_beneficiaries", "total_services", "billed_amount", "allowed_amount",
    "paid_amount", "standardized_amount",
]

# Declared text widths, in characters, per table and column.
DECLARED_WIDTHS: dict[str, dict[str, int]] = {
    "dim_doctors": {
        "first_name": 100, "last_name": 100, "specialty": 150, "credentials": 50,
        "city": 100, "state": 2, "entity_type": 20,
    },
    "dim_procedures": {"hcpcs_code": 10, "description": 500, "category": 150},
    "dim_departments": {"department_name": 100, "department_type": 50},
    "dim_hospitals": {
        "hospital_name": 255, "address": 255, "city": 100, "state": 2,
        "compliance_status": 100,
    },
    "dim_diagnoses": {"icd10_code": 10, "description": 500, "category": 150},
    "fact_claims": {"place_of_service": 5},
}

# Natural keys declared unique, per table.
UNIQUE_KEYS: dict[str, str] = {
    "dim_doctors": "npi_number",
    "dim_procedures": "hcpcs_code",
    "dim_diagnoses": "icd10_code",
}

# Columns declared NOT NULL, per table.
NOT_NULL: dict[str, str] = {
    "dim_departments": "department_name",
    "dim_hospitals": "hospital_name",
}

# Foreign keys of the fact: column -> referenced dimension.
FACT_FOREIGN_KEYS: dict[str, str] = {
    "doctor_id": "dim_doctors",
    "procedure_id": "dim_procedures",
    "department_id": "dim_departments",
}
