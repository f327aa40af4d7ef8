"""Default airline lookup tables, used when none are provided to a job."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Callsign codes of the airlines that are commonly seen in the home airspace.
AIRLINE_NAMES = {
    "KAL": "Korean Air",
    "AAR": "Asiana Airlines",
    "APZ": "Air Premia",
    "JJA": "Jeju Air",
    "JNA": "Jin Air",
    "TWB": "T'way Air",
    "ESR": "Eastar Jet",
    "ASV": "Air Seoul",
    "ABL": "Air Busan",
    "EOK": "Aero K",
    "AIH": "Air Incheon",
    "ANA": "All Nippon Airways",
    "JAL": "Japan Airlines",
    "APJ": "Peach Aviation",
    "SKY": "Skymark Airlines",
    "JTA": "Japan Transocean",
    "SJO": "J-Air",
    "JJP": "Jetstar Japan",
    "CCA": "Air China",
    "CES": "China Eastern",
    "CSN": "China Southern",
    "CHH": "Hainan Airlines",
    "CQH": "Spring Airlines",
    "CPA": "Cathay Pacific",
    "HDA": "Cathay Dragon",
    "CKK": "China Cargo",
    "AXM": "Air Asia",
    "HKE": "HK Express",
    "DAL": "Delta Air Lines",
    "UAL": "United Airlines",
    "ACA": "Air Canada",
    "FIN": "Finnair",
    "THY": "Turkish Airlines",
    "UAE": "Emirates",
    "QTR": "Qatar Airways",
    "SIA": "Singapore Airlines",
    "JST": "Jetstar Airways",
    "PTA": "Jetstar Asia",
    "CEB": "Cebu Pacific",
    "AIQ": "Thai AirAsia",
    "UPS": "UPS Airlines",
    "FDX": "FedEx Express",
    "GTI": "Atlas Air",
    "CKS": "Kalitta Air",
    "MGL": "MIAT Mongolian",
    "MG1": "MIAT Mongolian",
    "MG6": "MIAT Mongolian",
}

# Domestic airlines, classified as full-service (FCO) or low-cost (LCC) carriers.
CARRIER_CLASSES = {
    "Korean Air": "Korean FCO",
    "Asiana Airlines": "Korean FCO",
    "Air Premia": "Korean LCC",
    "Jeju Air": "Korean LCC",
    "Jin Air": "Korean LCC",
    "T'way Air": "Korean LCC",
    "Eastar Jet": "Korean LCC",
    "Air Seoul": "Korean LCC",
    "Air Busan": "Korean LCC",
    "Aero K": "Korean LCC",
    "Air Incheon": "Korean LCC",
}


def default_airline_codes(spark: SparkSession) -> DataFrame:
    return _dict_to_dataframe(spark, AIRLINE_NAMES, "code", "airline")


def default_carrier_classes(spark: SparkSession) -> DataFrame:
    return _dict_to_dataframe(spark, CARRIER_CLASSES, "airline", "carrier_class")


def _dict_to_dataframe(
    spark: SparkSession, mapping: dict[str, str], key_col: str, value_col: str
) -> DataFrame:
    return spark.createDataFrame(
        pa.table({key_col: list(mapping), value_col: list(mapping.values())})
    )
