"""Column expression builders. Most return Spark SQL strings for ``selectExpr``, ``where`` and ``F.expr``."""
