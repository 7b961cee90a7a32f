"""Reports and jobs built from the operators, as functions of ``SalesTables``."""
