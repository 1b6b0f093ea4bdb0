"""Spanish headers and values used in the incident files, and their mapping to table column names."""

# Maps landing file headers to incident columns, in table order.
INCIDENT_HEADERS = {
    "ID_EVENTO": "event_id",
    "DELITO": "offense",
    "AÑO": "event_year",
    "MES": "month_name",
    "DIA_SEMANA": "weekday_name",
    "HORA": "event_hour",
    "DEPTO": "department",
    "JURISDICCION": "jurisdiction",
    "BARRIO_MONTEVIDEO": "neighborhood",
    "TENTATIVA": "attempted",
    "VICT_RAP": "robbery_victim",
    "VICT_HUR": "theft_victim",
    "OBSERVACIONES": "note",
}
INCIDENT_COLUMNS = tuple(INCIDENT_HEADERS.values())

# Maps export file headers to fact columns, in table order.
FACT_HEADERS = {
    "BARRIO_MONTEVIDEO": "neighborhood",
    "MES": "month_name",
    "AÑO": "event_year",
    "DELITO": "offense",
    "JURISDICCION": "jurisdiction",
    "DIA_SEMANA": "weekday_name",
    "FRANJA_HORARIA": "time_band",
    "DEPTO": "department",
    "VICT_RAP": "robbery_victim",
    "VICT_HUR": "theft_victim",
    "Tentativa_SI": "attempted_count",
    "Tentativa_NO": "completed_count",
    "Cantidad_Crimenes": "incident_count",
}

# Reports use the fact headers plus the attempt rate.
REPORT_HEADERS = {**FACT_HEADERS, "Tasa_Interception_%": "attempt_rate_pct"}

BASE_DIMENSIONS = (
    "neighborhood",
    "month_name",
    "event_year",
    "offense",
    "jurisdiction",
)
OPTIONAL_DIMENSIONS = (
    "weekday_name",
    "time_band",
    "department",
    "robbery_victim",
    "theft_victim",
)
DIMENSIONS = BASE_DIMENSIONS + OPTIONAL_DIMENSIONS
MEASURES = ("attempted_count", "completed_count", "incident_count")
FACT_TYPES = {
    **dict.fromkeys(DIMENSIONS, "string"),
    "event_year": "int",
    **dict.fromkeys(MEASURES, "bigint"),
}

# Placeholders for missing values, matched after trimming and uppercasing.
MISSING_MARKERS = ("SIN DATO", "SIN DATOS", "N/A", "NA", "NULL", "NONE", "")

# Accepted spellings of the attempt flag, and its two normalized values.
YES_FLAGS = ("SI", "S", "SÍ", "1", "TRUE")
NO_FLAGS = ("NO", "N", "0", "FALSE")
YES, NO = "SI", "NO"

UNKNOWN_WEEKDAY = "DESCONOCIDO"

# Month names in calendar order. September has two accepted spellings.
MONTH_NUMBERS = {
    "ENERO": 1,
    "FEBRERO": 2,
    "MARZO": 3,
    "ABRIL": 4,
    "MAYO": 5,
    "JUNIO": 6,
    "JULIO": 7,
    "AGOSTO": 8,
    "SETIEMBRE": 9,
    "SEPTIEMBRE": 9,
    "OCTUBRE": 10,
    "NOVIEMBRE": 11,
    "DICIEMBRE": 12,
}
MONTH_NAMES = tuple(MONTH_NUMBERS)

# The published timeline maps only the twelve standard month names to dates.
STANDARD_MONTH_NUMBERS = {
    name: number for name, number in MONTH_NUMBERS.items() if name != "SETIEMBRE"
}

# Inclusive hour range of each time-of-day band.
TIME_BANDS = {
    "MADRUGADA": (0, 5),
    "MAÑANA": (6, 11),
    "TARDE": (12, 17),
    "NOCHE": (18, 23),
}

# Default department for the analysis.
CAPITAL = "MONTEVIDEO"

# Direction labels for a fitted trend and for the change between two years.
RISING, FALLING = "CRECIENTE", "DECRECIENTE"
INCREASE, DECREASE = "AUMENTO", "REDUCCION"
