"""Registration record fields and the registry's static lookup tables."""

from rodante.sources.deliveries import FileLayout

# Maps each field to its accepted CSV headers, in export column order.
HEADERS = {
    "categoria": ("CATEGORÍA",),
    "codigo_vehiculo": ("CÓDIGO DE VEHÍCULO",),
    "tipo_transaccion": ("TIPO TRANSACCIÓN",),
    "marca": ("MARCA",),
    "modelo": ("MODELO",),
    "pais": ("PAÍS", "PAIS"),
    "anio_modelo": ("AÑO MODELO",),
    "clase": ("CLASE",),
    "sub_clase": ("SUB CLASE",),
    "tipo": ("TIPO",),
    "avaluo": ("AVALÚO",),
    "fecha_proceso": ("FECHA PROCESO", "FECHA PROCESO (DD/MM/AA)"),
    "tipo_servicio": ("TIPO SERVICIO",),
    "cilindraje": ("CILINDRAJE",),
    "tipo_combustible": ("TIPO COMBUSTIBLE",),
    "fecha_compra": ("FECHA COMPRA (DD/MM/AA)",),
    "canton": ("CANTÓN", "CANTON"),
    "color_1": ("COLOR 1",),
    "color_2": ("COLOR 2",),
    "tipo_persona": ("PERSONA NATURAL - JURÍDICA",),
}
FIELDS = tuple(HEADERS)
# All fields except the record identifier.
RECORD_CONTENT_FIELDS = tuple(name for name in FIELDS if name != "codigo_vehiculo")

MODEL_FIELDS = ("marca", "modelo")
VEHICLE_FIELDS = (*MODEL_FIELDS, "pais", "anio_modelo", "clase", "sub_clase", "tipo")
TECHNOLOGY_FIELDS = ("tipo_combustible", "cilindraje")
PROFILE_FIELDS = (
    "tipo_transaccion",
    "tipo_servicio",
    "color_1",
    "color_2",
    "tipo_persona",
)

# Fields required to build the star schema.
REQUIRED_FIELDS = (
    "categoria",
    *VEHICLE_FIELDS,
    *TECHNOLOGY_FIELDS,
    "avaluo",
    "fecha_proceso",
    "canton",
)

EXPORT_LAYOUT = FileLayout(HEADERS, REQUIRED_FIELDS)

# Registration table schema: row position in the export, receipt timestamp, and every field as a string.
REGISTRATION_SCHEMA = "row_ord bigint, received_at timestamp, " + ", ".join(
    f"{name} string" for name in FIELDS
)

# Provinces of Ecuador, keyed by the first two characters of the canton code.
PROVINCES = {
    "01": "AZUAY",
    "02": "BOLÍVAR",
    "03": "CAÑAR",
    "04": "CARCHI",
    "05": "COTOPAXI",
    "06": "CHIMBORAZO",
    "07": "EL ORO",
    "08": "ESMERALDAS",
    "09": "GUAYAS",
    "10": "IMBABURA",
    "11": "LOJA",
    "12": "LOS RÍOS",
    "13": "MANABÍ",
    "14": "MORONA SANTIAGO",
    "15": "NAPO",
    "16": "PASTAZA",
    "17": "PICHINCHA",
    "18": "TUNGURAHUA",
    "19": "ZAMORA CHINCHIPE",
    "20": "GALÁPAGOS",
    "21": "SUCUMBÍOS",
    "22": "ORELLANA",
    "23": "SANTO DOMINGO",
    "24": "SANTA ELENA",
}
UNKNOWN_PROVINCE = "NO IDENTIFICADA"

# Engine-size bands as (maximum displacement in cc, label).
SIZE_BANDS = (
    (1000, "PEQUEÑO (≤1000cc)"),
    (2000, "MEDIANO (1001-2000cc)"),
    (3000, "GRANDE (2001-3000cc)"),
    (float("inf"), "EXTRA GRANDE (>3000cc)"),
)
UNKNOWN_SIZE = "NO ESPECIFICADO"
