"""Customer behaviour models trained with Spark on silver sales order lines."""
