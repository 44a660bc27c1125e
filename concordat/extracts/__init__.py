"""Extract identifiers, places and roles from the three source systems."""
