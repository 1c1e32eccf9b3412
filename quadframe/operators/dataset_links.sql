with owners as (
  select graph, arg_min(dataset, (dataset_pos, dataset)) as owner from graph_map where graph is not null group by graph
), owned as (
  select distinct owner, s, p, o, o_kind from quads join owners on g = graph
), described as (
  select distinct owner as target, s as iri from owned where not starts_with(s, '_:')
)
select owner as source, p as predicate, target, count(distinct (s, o)) as triples, count(distinct o) as objects
from owned join described on o = iri and owner <> target
where o_kind = 'iri' and p <> 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
group by all
