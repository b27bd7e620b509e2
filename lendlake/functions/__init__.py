"""Column expressions for the domain: names, literals, dates and the late-fee tariff."""
