"""Domain-agnostic DataFrame operators: joins, reshaping, series and hierarchies."""
