"""Emission declaration jobs, which join plant production to each plant's declared fuels and emission factors."""
