"""Link a gazetteer to a knowledge graph and audit its existing links with Apache Spark."""

__version__ = "0.1.0"
