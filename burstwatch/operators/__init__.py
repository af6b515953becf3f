"""DataFrame -> DataFrame operators of the routing and alerting stages."""
