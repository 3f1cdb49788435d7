"""Find a job function by name among the plan modules."""

from rollcall.plans import assessments, crosscheck, dashboard, early_warning, record_fields, streams, tenant_ingest

MODULES = (dashboard, tenant_ingest, assessments, streams, crosscheck, early_warning, record_fields)


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)
