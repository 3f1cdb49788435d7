-- Final streaming slices equal the batch mirror.
{mirror_tenant_endpoints}
