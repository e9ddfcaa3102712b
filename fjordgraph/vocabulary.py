"""IRIs of the weather vocabulary and of the RDF, RDFS and XSD terms it uses."""

from __future__ import annotations

from dataclasses import dataclass

# Standard W3C namespaces and terms.
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
RDFS_LABEL = "http://www.w3.org/2000/01/rdf-schema#label"
XSD = "http://www.w3.org/2001/XMLSchema#"

# Default namespace of the station graph.
DEFAULT_NS = "http://wx.example/"


@dataclass(frozen=True)
class Namespace:
    """The graph namespace ``ns`` and the series-link namespace ``ns + 'ts#'``."""

    ns: str = DEFAULT_NS

    @property
    def ts(self) -> str:
        return self.ns + "ts#"

    def term(self, local: str) -> str:
        return self.ns + local

    def series_term(self, local: str) -> str:
        return self.ts + local

    # Classes
    @property
    def weather_station(self) -> str:
        return self.term("WeatherStation")

    @property
    def sensor_class(self) -> str:
        return self.term("Sensor")

    @property
    def measurand_class(self) -> str:
        return self.term("Measurand")

    # Station properties
    @property
    def municipality(self) -> str:
        return self.term("municipality")

    @property
    def latitude(self) -> str:
        return self.term("latitude")

    @property
    def longitude(self) -> str:
        return self.term("longitude")

    @property
    def station_type(self) -> str:
        return self.term("stationType")

    @property
    def elevation(self) -> str:
        return self.term("elevation")

    @property
    def installed_year(self) -> str:
        return self.term("installedYear")

    @property
    def has_sensor(self) -> str:
        return self.term("hasSensor")

    # Sensor and measurand properties
    @property
    def measurand(self) -> str:
        return self.term("measurand")

    @property
    def installed_at(self) -> str:
        return self.term("installedAt")

    @property
    def has_unit(self) -> str:
        return self.term("hasUnit")

    # Series links and virtual data points
    @property
    def has_timeseries(self) -> str:
        return self.series_term("hasTimeseries")

    @property
    def has_external_id(self) -> str:
        return self.series_term("hasExternalId")

    @property
    def has_resource(self) -> str:
        return self.series_term("hasResource")

    @property
    def has_data_point(self) -> str:
        return self.series_term("hasDataPoint")

    @property
    def has_value(self) -> str:
        return self.series_term("hasValue")

    @property
    def has_timestamp(self) -> str:
        return self.series_term("hasTimestamp")

    # Node minting prefixes
    @property
    def municipality_prefix(self) -> str:
        return self.term("municipality/")

    @property
    def station_type_prefix(self) -> str:
        return self.term("StationType")

    @property
    def series_prefix(self) -> str:
        return self.term("ts/")


SENSOR_INFIX = "_sensor_"
