from hypothesis import HealthCheck, settings

# Spark competes with these tests for resources, so per-example timings are unreliable.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")
