"""Classification rules kept as data: diagnosis chapters, department buckets,
enforcement actions and code labels.

The values below are the classification the billing model is defined by; they
are matched ignoring letter case.
"""

from __future__ import annotations

# ICD-10 chapter of a diagnosis code, by the first character of its line.
# Any other first character (digit, space, other symbol) gives OTHER_CHAPTER.
DIAGNOSIS_CHAPTERS: dict[str, str] = {
    "A": "Infectious diseases",
    "B": "Infectious diseases",
    "C": "Neoplasms/Cancer",
    "D": "Blood disorders",
    "E": "Endocrine/Metabolic",
    "F": "Mental health",
    "G": "Nervous system",
    "H": "Eye and ear",
    "I": "Circulatory system",
    "J": "Respiratory system",
    "K": "Digestive system",
    "L": "Skin conditions",
    "M": "Musculoskeletal",
    "N": "Genitourinary",
    "O": "Pregnancy/Childbirth",
    "P": "Perinatal conditions",
    "Q": "Congenital abnormalities",
    "R": "Symptoms/Signs",
    "S": "Injury/Trauma",
    "T": "Injury/Poisoning",
    "U": "Special codes",
    "V": "External causes",
    "W": "External causes",
    "X": "External causes",
    "Y": "External causes",
    "Z": "Health status factors",
}
OTHER_CHAPTER = "Other"

# Enforcement actions that count as a compliance outcome, lowest to highest
# when compared ignoring case. A hospital's status is the highest it received.
COMPLIANCE_ACTIONS: list[str] = [
    "Administrative Closure",
    "CAP Request",
    "Closure Notice",
    "CMP Notice",
    "Met Requirements",
    "Warning Notice",
]
HOSPITAL_STATE = "IL"

# Department buckets of raw specialties. The first matching rule wins;
# "contains" tests substrings and "equals" whole values, both ignoring case.
# A specialty matching no rule falls into DEFAULT_DEPARTMENT.
DEPARTMENT_RULES: list[dict] = [
    {
        "bucket": "Surgery",
        "contains": ["Surgery"],
        "equals": [
            "Neurosurgery", "Urology", "Otolaryngology", "Orthopedic Surgery",
            "Ophthalmology", "Podiatry", "Oral Surgery (Dentist only)",
            "Maxillofacial Surgery",
        ],
    },
    {"bucket": "Cardiology", "contains": ["Cardiac", "Cardiology", "Heart"], "equals": []},
    {
        "bucket": "Diagnostics",
        "contains": [
            "Radiology", "Pathology", "Laboratory", "Diagnostic", "X-Ray", "Nuclear", "Slide",
        ],
        "equals": [],
    },
    {
        "bucket": "Oncology",
        "contains": ["Oncology", "Hematology", "Radiation", "Transplant"],
        "equals": [],
    },
    {
        "bucket": "Primary Care",
        "contains": [],
        "equals": [
            "Family Practice", "Internal Medicine", "General Practice", "Nurse Practitioner",
            "Physician Assistant", "Geriatric Medicine", "Preventive Medicine",
            "Pediatric Medicine",
        ],
    },
    {
        "bucket": "Mental Health",
        "contains": ["Psych", "Counselor", "Social Worker", "Marriage", "Addiction"],
        "equals": [],
    },
    {
        "bucket": "Therapy & Rehab",
        "contains": ["Therap", "Rehabilitation", "Audiologist", "Dietitian", "Chiropractic"],
        "equals": [],
    },
    {
        "bucket": "Emergency & Acute",
        "contains": ["Emergency", "Critical Care", "Hospitalist", "Anesthesi", "CRNA"],
        "equals": [],
    },
    {
        "bucket": "Support Services",
        "contains": [
            "Ambulance", "Ambulatory", "Supplier", "Pharmacy", "Infusion", "Immunizer",
            "Flu", "IDTF",
        ],
        "equals": [],
    },
]
DEFAULT_DEPARTMENT = "Specialty Medicine"
DEPARTMENT_TYPES: list[str] = [r["bucket"] for r in DEPARTMENT_RULES] + [DEFAULT_DEPARTMENT]

# Provider entity codes and their labels; anything else, NULL included, is UNKNOWN_ENTITY.
ENTITY_TYPES: dict[str, str] = {"I": "Individual", "O": "Organization"}
UNKNOWN_ENTITY = "Unknown"

# Procedure drug flags and their categories; anything else is OTHER_CATEGORY.
DRUG_CATEGORIES: dict[str, str] = {"Y": "Drug/Medication", "N": "Procedure/Service"}
OTHER_CATEGORY = "Other"

# Billed amount suspected to be a placeholder rather than a real charge.
SENTINEL_BILLED = "99999.99"
