"""Schema of the encounter export."""

IDENTIFIERS = ("encounter_id", "patient_nbr")
LABEL = "readmitted"

# Diagnosis codes such as '250.80' look numeric but must stay strings to preserve their zeros.
DIAGNOSES = ("diag_1", "diag_2", "diag_3")

# One column per drug, recording the dosage change.
DRUGS = (
    "metformin",
    "repaglinide",
    "nateglinide",
    "chlorpropamide",
    "glimepiride",
    "acetohexamide",
    "glipizide",
    "glyburide",
    "tolbutamide",
    "pioglitazone",
    "rosiglitazone",
    "acarbose",
    "miglitol",
    "troglitazone",
    "tolazamide",
    "examide",
    "citoglipton",
    "insulin",
    "glyburide_metformin",
    "glipizide_metformin",
    "glimepiride_pioglitazone",
    "metformin_rosiglitazone",
    "metformin_pioglitazone",
)

# Feature names and data types, in the export's column order.
FEATURE_TYPES = {
    "race": "string",
    "gender": "string",
    "age": "string",
    "weight": "string",
    "admission_type_id": "int",
    "discharge_disposition_id": "int",
    "admission_source_id": "int",
    "time_in_hospital": "int",
    "payer_code": "string",
    "medical_specialty": "string",
    "num_lab_procedures": "int",
    "num_procedures": "int",
    "num_medications": "int",
    "number_outpatient": "int",
    "number_emergency": "int",
    "number_inpatient": "int",
    **dict.fromkeys(DIAGNOSES, "string"),
    "number_diagnoses": "int",
    "max_glu_serum": "string",
    "a1cresult": "string",
    **dict.fromkeys(DRUGS, "string"),
    "change": "string",
    "diabetesmed": "string",
}
FEATURES = tuple(FEATURE_TYPES)
TEXT_FEATURES = tuple(
    name for name, data_type in FEATURE_TYPES.items() if data_type == "string"
)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in TEXT_FEATURES)

# Cleaning casts numeric features to double because an imputed median may be fractional.
CLEANED_SCHEMA = ", ".join(
    f"{name} {'double' if name in NUMERIC_FEATURES else 'string'}"
    for name in (*FEATURES, LABEL)
)

SPLITS = ("train", "validation", "test")

MODEL_NAME = "readmission"
