"""Pieces of the plain relational SQL that states what the graph jobs return.

The statements are DuckDB SQL over the tables registered as views under their
names; they use no triples, so they check the graph path independently.
"""

NS = "http://wx.example/"
RDF_TYPE_IRI = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
RDFS_LABEL_IRI = "http://www.w3.org/2000/01/rdf-schema#label"


def title_case_sql(expr: str) -> str:
    """Upper-case the first character of each space-separated word, lower the rest."""
    return (
        f"array_to_string(list_transform(string_split({expr}, ' '), "
        "lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ')"
    )


VALID_STATION_SQL = (
    "name IS NOT NULL AND municipality IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL "
    "AND station_type IS NOT NULL AND elevation_m IS NOT NULL AND installed_year IS NOT NULL"
)

# Distinct valid station rows with their station-type IRI.
VALID_STATIONS_CTE = f"""valid AS (
  SELECT DISTINCT station_id, name, municipality, latitude, longitude, station_type, elevation_m,
         installed_year, '{NS}StationType' || {title_case_sql('station_type')} AS type_iri
  FROM stations WHERE {VALID_STATION_SQL}
)"""
