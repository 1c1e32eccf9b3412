SELECT dataset,
  CASE WHEN coalesce(len(params), 0) >= 4 THEN replace(CASE WHEN coalesce(len(params), 0) >= 3 THEN replace(CASE WHEN coalesce(len(params), 0) >= 2 THEN replace(CASE WHEN coalesce(len(params), 0) >= 1 THEN replace("group", '%{' || params[1].name || '}', coalesce(params[1].value, '')) ELSE "group" END, '%{' || params[2].name || '}', coalesce(params[2].value, '')) ELSE CASE WHEN coalesce(len(params), 0) >= 1 THEN replace("group", '%{' || params[1].name || '}', coalesce(params[1].value, '')) ELSE "group" END END, '%{' || params[3].name || '}', coalesce(params[3].value, '')) ELSE CASE WHEN coalesce(len(params), 0) >= 2 THEN replace(CASE WHEN coalesce(len(params), 0) >= 1 THEN replace("group", '%{' || params[1].name || '}', coalesce(params[1].value, '')) ELSE "group" END, '%{' || params[2].name || '}', coalesce(params[2].value, '')) ELSE CASE WHEN coalesce(len(params), 0) >= 1 THEN replace("group", '%{' || params[1].name || '}', coalesce(params[1].value, '')) ELSE "group" END END END, '%{' || params[4].name || '}', coalesce(params[4].value, '')) ELSE CASE WHEN coalesce(len(params), 0) >= 3 THEN replace(CASE WHEN coalesce(len(params), 0) >= 2 THEN replace(CASE WHEN coalesce(len(params), 0) >= 1 THEN replace("group", '%{' || params[1].name || '}', coalesce(params[1].value, '')) ELSE "group" END, '%{' || params[2].name || '}', coalesce(params[2].value, '')) ELSE CASE WHEN coalesce(len(params), 0) >= 1 THEN replace("group", '%{' || params[1].name || '}', coalesce(params[1].value, '')) ELSE "group" END END, '%{' || params[3].name || '}', coalesce(params[3].value, '')) ELSE CASE WHEN coalesce(len(params), 0) >= 2 THEN replace(CASE WHEN coalesce(len(params), 0) >= 1 THEN replace("group", '%{' || params[1].name || '}', coalesce(params[1].value, '')) ELSE "group" END, '%{' || params[2].name || '}', coalesce(params[2].value, '')) ELSE CASE WHEN coalesce(len(params), 0) >= 1 THEN replace("group", '%{' || params[1].name || '}', coalesce(params[1].value, '')) ELSE "group" END END END END AS "group",
  list_transform(url, lambda u: CASE WHEN coalesce(len(params), 0) >= 4 THEN replace(CASE WHEN coalesce(len(params), 0) >= 3 THEN replace(CASE WHEN coalesce(len(params), 0) >= 2 THEN replace(CASE WHEN coalesce(len(params), 0) >= 1 THEN replace(u, '%{' || params[1].name || '}', coalesce(params[1].value, '')) ELSE u END, '%{' || params[2].name || '}', coalesce(params[2].value, '')) ELSE CASE WHEN coalesce(len(params), 0) >= 1 THEN replace(u, '%{' || params[1].name || '}', coalesce(params[1].value, '')) ELSE u END END, '%{' || params[3].name || '}', coalesce(params[3].value, '')) ELSE CASE WHEN coalesce(len(params), 0) >= 2 THEN replace(CASE WHEN coalesce(len(params), 0) >= 1 THEN replace(u, '%{' || params[1].name || '}', coalesce(params[1].value, '')) ELSE u END, '%{' || params[2].name || '}', coalesce(params[2].value, '')) ELSE CASE WHEN coalesce(len(params), 0) >= 1 THEN replace(u, '%{' || params[1].name || '}', coalesce(params[1].value, '')) ELSE u END END END, '%{' || params[4].name || '}', coalesce(params[4].value, '')) ELSE CASE WHEN coalesce(len(params), 0) >= 3 THEN replace(CASE WHEN coalesce(len(params), 0) >= 2 THEN replace(CASE WHEN coalesce(len(params), 0) >= 1 THEN replace(u, '%{' || params[1].name || '}', coalesce(params[1].value, '')) ELSE u END, '%{' || params[2].name || '}', coalesce(params[2].value, '')) ELSE CASE WHEN coalesce(len(params), 0) >= 1 THEN replace(u, '%{' || params[1].name || '}', coalesce(params[1].value, '')) ELSE u END END, '%{' || params[3].name || '}', coalesce(params[3].value, '')) ELSE CASE WHEN coalesce(len(params), 0) >= 2 THEN replace(CASE WHEN coalesce(len(params), 0) >= 1 THEN replace(u, '%{' || params[1].name || '}', coalesce(params[1].value, '')) ELSE u END, '%{' || params[2].name || '}', coalesce(params[2].value, '')) ELSE CASE WHEN coalesce(len(params), 0) >= 1 THEN replace(u, '%{' || params[1].name || '}', coalesce(params[1].value, '')) ELSE u END END END END) AS url,
  CASE WHEN coalesce(len(params), 0) >= 4 THEN replace(CASE WHEN coalesce(len(params), 0) >= 3 THEN replace(CASE WHEN coalesce(len(params), 0) >= 2 THEN replace(CASE WHEN coalesce(len(params), 0) >= 1 THEN replace(output, '%{' || params[1].name || '}', coalesce(params[1].value, '')) ELSE output END, '%{' || params[2].name || '}', coalesce(params[2].value, '')) ELSE CASE WHEN coalesce(len(params), 0) >= 1 THEN replace(output, '%{' || params[1].name || '}', coalesce(params[1].value, '')) ELSE output END END, '%{' || params[3].name || '}', coalesce(params[3].value, '')) ELSE CASE WHEN coalesce(len(params), 0) >= 2 THEN replace(CASE WHEN coalesce(len(params), 0) >= 1 THEN replace(output, '%{' || params[1].name || '}', coalesce(params[1].value, '')) ELSE output END, '%{' || params[2].name || '}', coalesce(params[2].value, '')) ELSE CASE WHEN coalesce(len(params), 0) >= 1 THEN replace(output, '%{' || params[1].name || '}', coalesce(params[1].value, '')) ELSE output END END END, '%{' || params[4].name || '}', coalesce(params[4].value, '')) ELSE CASE WHEN coalesce(len(params), 0) >= 3 THEN replace(CASE WHEN coalesce(len(params), 0) >= 2 THEN replace(CASE WHEN coalesce(len(params), 0) >= 1 THEN replace(output, '%{' || params[1].name || '}', coalesce(params[1].value, '')) ELSE output END, '%{' || params[2].name || '}', coalesce(params[2].value, '')) ELSE CASE WHEN coalesce(len(params), 0) >= 1 THEN replace(output, '%{' || params[1].name || '}', coalesce(params[1].value, '')) ELSE output END END, '%{' || params[3].name || '}', coalesce(params[3].value, '')) ELSE CASE WHEN coalesce(len(params), 0) >= 2 THEN replace(CASE WHEN coalesce(len(params), 0) >= 1 THEN replace(output, '%{' || params[1].name || '}', coalesce(params[1].value, '')) ELSE output END, '%{' || params[2].name || '}', coalesce(params[2].value, '')) ELSE CASE WHEN coalesce(len(params), 0) >= 1 THEN replace(output, '%{' || params[1].name || '}', coalesce(params[1].value, '')) ELSE output END END END END AS output
FROM fetch_locations
