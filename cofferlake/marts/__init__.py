"""Business reports built on the silver layer: growth, revenue, credit, fraud, compliance and treasury."""
