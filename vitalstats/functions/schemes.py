"""Classification schemes used throughout the study, kept as plain data.

Operators receive these as arguments, so another country's regions or a
different set of age bands only needs a new table here, not new code.
"""

# Six adult age bands (lower, upper, label) with an open top band.
AGE6 = [
    (20, 39, "20-39 años"),
    (40, 49, "40-49 años"),
    (50, 59, "50-59 años"),
    (60, 69, "60-69 años"),
    (70, 79, "70-79 años"),
]
AGE6_TOP = (80, "80+ años")

# Four age bands from 15 (lower, upper, label) with an open top band.
AGE4 = [
    (15, 34, "15 a 34 años"),
    (35, 54, "35 a 54 años"),
    (55, 74, "55 a 74 años"),
]
AGE4_TOP = (75, "75+ años")

AGE6_LABELS = [label for _, _, label in AGE6] + [AGE6_TOP[1]]
AGE4_LABELS = [label for _, _, label in AGE4] + [AGE4_TOP[1]]

# Monthly death register: leading number of grupo_etario -> six-band label.
MONTHLY_AGE_GROUPS = {
    2: "20-39 años",
    3: "40-49 años",
    4: "50-59 años",
    5: "60-69 años",
    6: "70-79 años",
    7: "80+ años",
}
MONTHLY_AGE_RANGE = ("02.de 20 a 39 anios", "07. de 80 anios y mas")

# Annual death register: leading number of grupo_edad -> four-band label.
ANNUAL_AGE_GROUPS = {
    2: "15 a 34 años",
    3: "35 a 54 años",
    4: "55 a 74 años",
    5: "75+ años",
}
ANNUAL_AGE_RANGE = ("02.De 15 a 34 anios", "05.De 75 anios y mas")

# Nine-region grouping by province name as typed in the case line list.
REGION9_BY_NAME = {
    "Corrientes": "NEA",
    "Chaco": "NEA",
    "Formosa": "NEA",
    "Misiones": "NEA",
    "Jujuy": "NOA1",
    "Salta": "NOA1",
    "Tucumán": "NOA",
    "Catamarca": "NOA2",
    "Santiago del Estero": "NOA2",
    "Mendoza": "Cuyo1",
    "La Rioja": "Cuyo2",
    "San Juan": "Cuyo2",
    "San Luis": "Cuyo2",
    "La Pampa": "Patagonia Norte",
    "Neuquén": "Patagonia Norte",
    "Río Negro": "Patagonia Norte",
    "Chubut": "Patagonia Sur",
    "Santa Cruz": "Patagonia Sur",
    "Tierra del Fuego": "Patagonia Sur",
}
REGION9_DEFAULT = "Centro"

# Monthly death register: leading number of the coded region -> region name.
MONTHLY_REGIONS = {
    1: "Centro",
    2: "NEA",
    3: "NOA1",
    4: "NOA",
    5: "NOA2",
    6: "Cuyo1",
    7: "Cuyo2",
    8: "Patagonia Norte",
    9: "Patagonia Sur",
}
MONTHLY_REGION_UNKNOWN = "10.sin especificar."
MONTHLY_REGION_CODES = [f"{k}.{v}" for k, v in MONTHLY_REGIONS.items()]

# Six-region grouping by province id.
REGION6_BY_ID = {
    2: "CABA",
    6: "Pampeana",
    14: "Pampeana",
    30: "Pampeana",
    42: "Pampeana",
    82: "Pampeana",
    10: "Noroeste",
    38: "Noroeste",
    46: "Noroeste",
    66: "Noroeste",
    86: "Noroeste",
    90: "Noroeste",
    18: "Noreste",
    22: "Noreste",
    34: "Noreste",
    54: "Noreste",
    50: "Cuyo",
    70: "Cuyo",
    74: "Cuyo",
}
REGION6_DEFAULT = "Patagónica"

# Non-communicable cause groups as inclusive ICD-10 ranges in byte order;
# the first matching range wins.
CAUSE_RANGES = [
    ("E10", "E14", "Diabetes mellitus"),
    ("J30", "J99", "Enf. respiratoria crónica"),
    ("I00", "I99", "Enf. cardiovascular"),
    ("C00", "D48", "Neoplasias"),
]
CAUSE_DEFAULT = "Otra"
GARBAGE_LABEL = "Código basura"
CAUSE_LABELS = [label for _, _, label in CAUSE_RANGES] + [CAUSE_DEFAULT, GARBAGE_LABEL]
DIABETES_RANGE = ("E10", "E14")

# Death year -> census whose population is the denominator.
CENSUS_EPOCHS = [
    (2005, 2009, 2001),
    (2010, 2019, 2010),
]
CENSUS_EPOCH_DEFAULT = 2022

# Monthly register jurisdictions whose names are replaced by the official
# spelling; province 99 ("no data") gets no name.
JURISDICTION_NAMES = {
    14: "Córdoba",
    30: "Entre Ríos",
    6: "Buenos Aires",
    90: "Tucumán",
}
JURISDICTION_UNKNOWN = 99

# Sex codes of the line list and their labels.
SEX_LABELS = {"F": "femenino", "M": "masculino"}
SEXES = ["femenino", "masculino"]

# Province ids that mean "abroad" or "unknown" in the annual register.
ANNUAL_PROVINCE_MISSING = [98, 99]
