"""Column expressions: IRI minting, title case, typed objects, rounding and RDF term text."""
